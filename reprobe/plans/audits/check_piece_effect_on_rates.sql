-- uses: classify_retry
SELECT model, testcode, first_failitem,
    count(*) AS alarms, count(*) FILTER (is_true_alram) AS true_alarms,
    count(*) FILTER (is_check) AS check_alarms,
    count(*) FILTER (is_check AND is_true_alram) AS check_true,
    avg(is_true_alram::INT) AS reported_rate,
    avg(is_true_alram::INT) FILTER (NOT is_check) AS unit_rate
FROM (
    SELECT *, p_n IN ('NULL', 'NO READ')
        OR (p_n IN (SELECT p_n FROM check_pieces)) IS TRUE AS is_check
    FROM classify_retry
)
WHERE NOT is_no_alram
GROUP BY model, testcode, first_failitem
HAVING bool_or(is_check)
