-- uses: session_runs
WITH cases AS (
    SELECT * REPLACE (coalesce(insp_dt_diff > gap_seconds AND pre_test_seq >= test_seq, false) AS opens)
    FROM (SELECT *, unnest([900, 1800, 3600, 7200, 14400]) AS gap_seconds FROM session_runs)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY gap_seconds, model, p_n ORDER BY run_no) AS session
    FROM cases
), judged AS (
    SELECT gap_seconds, count(result) AS results,
        count(*) FILTER (result = 'FAIL') AS fails, count(*) FILTER (result = 'PASS') AS passes,
        first(model ORDER BY insp_dt, concat_ws('_', bcr_ip, jig), result NULLS FIRST,
            error_code NULLS FIRST, failitem NULLS FIRST, test_time NULLS FIRST,
            test_name NULLS FIRST, model) AS model
    FROM numbered GROUP BY gap_seconds, p_n, testcode, session
)
SELECT gap_seconds, model, retests,
    count(*) FILTER (fails > 1 AND fails = results) AS true_alarms,
    count(*) FILTER (fails > 0 AND passes > 0) AS false_alarms,
    count(*) FILTER (passes > 0 AND passes = results) AS no_alarms
FROM (SELECT gap_seconds, model, count(*) FILTER (opens) AS retests FROM cases GROUP BY ALL)
LEFT JOIN judged USING (gap_seconds, model)
GROUP BY ALL
