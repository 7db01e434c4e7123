-- uses: parsed_runs
SELECT line_code, testcode, date_trunc('hour', insp_dt) AS hour_start, ltype, count(*) AS run_count,
    count(*) FILTER (result = 'FAIL') AS fail_count,
    count(*) FILTER (error_code = 'E034') AS retry_count,
    count(*) FILTER (result = 'FAIL') / count(*) AS fail_rate
FROM parsed_runs LEFT JOIN line_info USING (line_code)
GROUP BY ALL
