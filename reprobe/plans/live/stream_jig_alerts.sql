-- uses: parsed_runs
SELECT bcr_ip, jig, date_trunc('hour', insp_dt) - to_hours(age) AS span_start,
    count(*) AS run_count, count(*) FILTER (result = 'FAIL') AS fail_count
FROM (SELECT *, unnest([0, 1, 2, 3]) AS age FROM parsed_runs)
WHERE result IN ('PASS', 'FAIL') AND bcr_ip NOT IN ('', 'null') AND jig NOT IN ('', 'null')
GROUP BY ALL
HAVING fail_count >= 3 AND 2 * fail_count >= run_count
