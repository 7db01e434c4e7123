-- uses: checked_rows
SELECT dt, run_time AS insp_dt, epoch(run_time)::BIGINT AS unix_insp_dt, p_n, model, line_code,
    bcr_ip, jig, test_name, upper(result) AS result, failitem, testcode, error_code,
    seconds AS test_time
FROM checked_rows
WHERE reason IS NULL
