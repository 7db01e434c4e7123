-- The distinct runs of each tester and calendar day, whatever their serials.
-- uses: checked_rows
SELECT line_code, bcr_ip, run_time::DATE AS day,
    count(DISTINCT [p_n, testcode, insp_dt, jig]) AS runs
FROM checked_rows
WHERE line_code NOT IN ('', 'null') AND bcr_ip NOT IN ('', 'null')
    AND run_time BETWEEN TIMESTAMP '2025-07-07 07:00:00' AND TIMESTAMP '2025-08-09 07:00:00'
GROUP BY ALL
