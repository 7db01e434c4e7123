-- uses: classify_retry
SELECT testcode, ipjig, count(*) AS group_count, count(*) FILTER (is_false_alram) AS false_alarms,
    sum(p) AS expected_false, sum(p) + 3 * sqrt(sum(p * (1 - p))) AS upper_limit,
    false_alarms > upper_limit + 0.000001 AS is_suspect
FROM (SELECT *, avg(is_false_alram::INT) OVER (PARTITION BY model, testcode) AS p FROM classify_retry)
GROUP BY testcode, ipjig
