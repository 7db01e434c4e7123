-- uses: classify_retry
SELECT *, row_number() OVER worst::INT AS item_rank,
    sum(false_alarms) OVER worst / sum(false_alarms) OVER (PARTITION BY model) AS cumulative_share
FROM (
    SELECT model, testcode, first_failitem, count(*) AS false_alarms
    FROM classify_retry WHERE is_false_alram GROUP BY ALL
)
WINDOW worst AS (PARTITION BY model ORDER BY false_alarms DESC, testcode, first_failitem NULLS FIRST)
