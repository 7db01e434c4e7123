-- uses: classify_retry
SELECT model, testcode, first_failitem, count(*) FILTER (is_true_alram) AS true_alarms,
    count(*) FILTER (is_false_alram) AS false_alarms, avg(is_true_alram::INT) AS true_rate
FROM classify_retry
WHERE NOT is_no_alram
GROUP BY ALL
