-- uses: session_runs
SELECT model, p_n, retest_gid, back.insp_dt AS returned_at, back.testcode AS return_testcode,
    back.insp_dt_diff AS away_seconds, back.earlier.testcode AS left_testcode,
    back.earlier.result AS left_result, back.earlier.failitem AS left_failitem,
    count(*) FILTER (back.earlier.result = 'FAIL' AND back.earlier.failitem NOT IN ('', 'null')
        AND run.result = 'FAIL' AND run.testcode = back.earlier.testcode
        AND run.failitem = back.earlier.failitem) > 0 AS failed_again
FROM session_runs AS back JOIN session_runs AS run USING (model, p_n, retest_gid)
WHERE back.opens
GROUP BY ALL
