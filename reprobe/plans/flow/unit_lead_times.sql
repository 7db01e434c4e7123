-- uses: retest_sessions
WITH units AS (
    SELECT model, max(unix_insp_dt) - min(unix_insp_dt) AS seconds,
        CASE WHEN max(retest_gid) > 0 THEN 'retested' WHEN bool_or(result = 'FAIL') THEN 'failed'
            ELSE 'straight' END AS history
    FROM retest_sessions GROUP BY model, p_n
)
SELECT model, history, count(*) AS unit_count, avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds)[(50 * count(*) + 99) // 100] AS p50_seconds,
    list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_seconds
FROM units
GROUP BY ALL
