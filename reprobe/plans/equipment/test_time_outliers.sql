-- uses: station_runs
WITH timed AS (
    FROM station_runs WHERE result = 'PASS' AND test_time IS NOT NULL
), centres AS (
    SELECT model, testcode, list_sort(list(test_time))[(count(*) + 1) // 2] AS median_time
    FROM timed GROUP BY ALL
), spreads AS (
    SELECT model, testcode, median_time,
        list_sort(list(abs(test_time - median_time)))[(count(*) + 1) // 2] AS median_deviation
    FROM timed JOIN centres USING (model, testcode) GROUP BY ALL
)
SELECT model, testcode, p_n, insp_dt, bcr_ip, jig, test_time, median_time, median_deviation
FROM timed JOIN spreads USING (model, testcode)
WHERE abs(test_time - median_time) > 6 * median_deviation
