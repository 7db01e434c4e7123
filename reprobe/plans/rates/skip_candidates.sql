-- uses: classified_groups
WITH items AS (
    SELECT report, model, testcode, first_failitem, count(*) AS n, avg(is_true_alram::INT) AS p,
        count(*) FILTER (is_true_alram) AS true_alarms, sum(test_num - 1)::BIGINT AS runs_saved,
        1.96::DOUBLE AS z
    FROM classified_groups
    WHERE NOT is_no_alram AND first_failitem NOT IN ('', 'null')
    GROUP BY ALL
)
SELECT report, model, testcode, first_failitem, true_alarms, n - true_alarms AS false_alarms,
    if(p = 0, 0, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
        / (1 + z * z / n)) AS rate_low,
    rate_low >= 0.7 AS is_candidate, runs_saved
FROM items
