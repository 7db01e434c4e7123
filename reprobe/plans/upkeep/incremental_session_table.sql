-- uses: retest_sessions
SELECT model, p_n, retest_gid, min(insp_dt) AS started_at, max(insp_dt) AS ended_at,
    count(*) AS row_count, count(*) FILTER (result = 'FAIL') AS fail_count,
    max(test_seq) AS highest_seq
FROM retest_sessions
GROUP BY ALL
