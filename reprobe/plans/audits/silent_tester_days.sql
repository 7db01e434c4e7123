-- uses: tester_days, tester_days[inspections = late_uploads]
WITH line_days AS (
    SELECT line_code, day, sum(runs)::BIGINT AS line_runs FROM tester_days GROUP BY ALL
), testers AS (
    SELECT line_code, bcr_ip, min(day) AS first_day, max(day) AS last_day,
        sum(runs) AS own, sum(line_runs) AS of_line
    FROM tester_days JOIN line_days USING (line_code, day)
    GROUP BY ALL
)
SELECT line_code, bcr_ip, day AS silent_day, line_runs, line_runs * own / of_line AS expected_runs,
    line_runs * own >= 10 * of_line AS is_suspect, coalesce(uploaded.runs, 0) AS uploaded_runs
FROM testers JOIN line_days USING (line_code)
LEFT JOIN tester_days AS filed USING (line_code, bcr_ip, day)
LEFT JOIN tester_days_of_late_uploads AS uploaded USING (line_code, bcr_ip, day)
WHERE day > first_day AND day < last_day AND filed.runs IS NULL
