-- uses: ordered_runs
SELECT line_code, testcode, work_day, count(*) AS run_count,
    count(*) FILTER (result = 'FAIL') AS fail_count, centre,
    least(1, centre + 3 * sqrt(centre * (1 - centre) / run_count)) AS upper_limit,
    fail_count / run_count > upper_limit + 1e-9 AS is_high
FROM (
    SELECT *, avg((result = 'FAIL')::INT) OVER (PARTITION BY line_code, testcode) AS centre
    FROM ordered_runs
    WHERE result IN ('PASS', 'FAIL') AND line_code NOT IN ('', 'null') AND testcode NOT IN ('', 'null')
)
GROUP BY line_code, testcode, work_day, centre
