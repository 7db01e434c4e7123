-- uses: classified_groups
SELECT model, testcode, first_failitem,
    count(*) FILTER (report = 'retry' AND is_true_alram) AS retry_true,
    count(*) FILTER (report = 'retry' AND is_false_alram) AS retry_false,
    count(*) FILTER (report = 'retest' AND is_true_alram) AS retest_true,
    count(*) FILTER (report = 'retest' AND is_false_alram) AS retest_false,
    avg(is_true_alram::INT) FILTER (report = 'retry') AS retry_rate,
    avg(is_true_alram::INT) FILTER (report = 'retest') AS retest_rate
FROM classified_groups
WHERE NOT is_no_alram AND first_failitem IS NOT NULL
GROUP BY ALL
