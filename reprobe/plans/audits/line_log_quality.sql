-- uses: checked_rows
SELECT dt, line_code, count(*) AS row_count,
    count(*) FILTER (reason = 'blank_serial') AS blank_serials,
    count(*) FILTER (run_time IS NULL) AS bad_times,
    count(*) FILTER (seconds IS NULL) AS bad_test_times,
    count(*) FILTER (coalesce(upper(result), '') NOT IN ('PASS', 'FAIL')) AS odd_results,
    count(*) - count(DISTINCT logged) AS repeated_rows,
    count(*) FILTER (strftime(run_time, '%Y%m%d')::INT < dt) AS late_rows
FROM checked_rows AS logged
GROUP BY dt, line_code
