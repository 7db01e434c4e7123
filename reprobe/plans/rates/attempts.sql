-- The verdicts of a serial at one station within one session, in order.
-- uses: grouped_runs
SELECT *, row_number() OVER visit AS attempt, lag(result) OVER visit AS pre_result,
    lag(ipjig) OVER visit AS pre_ipjig, lag(insp_dt) OVER visit AS pre_insp_dt,
    lag(test_time) OVER visit AS pre_test_time,
    row_number() OVER (
        PARTITION BY p_n, testcode, retest_gid, insp_dt, ipjig, result, error_code, failitem,
            test_time, test_name, model
        ORDER BY place
    ) > 1 AS is_copy,
    count(*) FILTER (result = 'PASS') OVER visit - (result = 'PASS')::INT AS earlier_passes
FROM grouped_runs
WHERE result IN ('PASS', 'FAIL')
WINDOW visit AS (PARTITION BY p_n, testcode, retest_gid ORDER BY place)
