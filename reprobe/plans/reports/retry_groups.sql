-- uses: session_runs
WITH followed AS (
    SELECT * EXCLUDE (pre_test_seq), lag(test_seq) OVER visit AS pre_test_seq,
        lag(error_code) OVER visit AS pre_error_code, row_number() OVER visit AS place
    FROM session_runs
    WINDOW visit AS (PARTITION BY model, p_n, test_seq, testcode, retest_gid ORDER BY event_no)
)
SELECT insp_dt, p_n, model, concat_ws('_', bcr_ip, jig) AS ipjig, testcode, test_name,
    pre_test_seq, test_seq, retest_gid,
    count(*) FILTER (place > 1 AND error_code = 'E034' AND coalesce(pre_error_code, '') IN ('', 'null'))
        OVER (PARTITION BY model, p_n, test_seq, testcode, retest_gid ORDER BY place) AS retry_gid,
    result, pre_error_code, error_code, failitem, test_time
FROM followed
