-- uses: classify_retry, classify_retry[clean_inspections = distinct_runs]
SELECT model, testcode, first_failitem,
    count(*) FILTER (logged AND is_true_alram) AS true_logged,
    count(*) FILTER (logged AND is_false_alram) AS false_logged,
    coalesce(sum(test_num) FILTER (logged), 0)::BIGINT AS runs_logged,
    count(*) FILTER (NOT logged AND is_true_alram) AS true_distinct,
    count(*) FILTER (NOT logged AND is_false_alram) AS false_distinct,
    coalesce(sum(test_num) FILTER (NOT logged), 0)::BIGINT AS runs_distinct,
    true_logged <> true_distinct OR false_logged <> false_distinct AS alarms_differ
FROM (
    SELECT *, true AS logged FROM classify_retry
    UNION ALL
    SELECT *, false FROM classify_retry_of_distinct_runs
)
WHERE NOT is_no_alram
GROUP BY model, testcode, first_failitem
