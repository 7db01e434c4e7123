-- uses: attempts
SELECT testcode,
    CASE WHEN wait >= 3600 THEN 3600 WHEN wait >= 900 THEN 900 WHEN wait >= 300 THEN 300
        WHEN wait >= 120 THEN 120 WHEN wait >= 60 THEN 60 WHEN wait >= 30 THEN 30
        WHEN wait IS NOT NULL THEN 0 END AS min_wait,
    count(*) AS repeats, count(*) FILTER (result = 'PASS') AS passes, passes / repeats AS pass_rate
FROM (
    SELECT *, date_diff('second', pre_insp_dt, insp_dt) - if(pre_test_time > 0, pre_test_time, NULL)
        AS wait
    FROM attempts
)
WHERE pre_result = 'FAIL' AND NOT is_copy
GROUP BY testcode, min_wait
