-- uses: judged_groups
SELECT model, testcode, first_failitem, count(*) AS alarms,
    count(*) FILTER (is_true_alram) AS true_alarms,
    count(*) FILTER (is_true_alram AND others = 0) AS same_item_alarms,
    same_item_alarms / alarms AS same_item_rate
FROM (
    SELECT *, len([
        run FOR run IN runs IF run.result = 'FAIL' AND run.failitem IS DISTINCT FROM first_failitem
    ]) AS others
    FROM judged_groups
)
WHERE report = 'retry' AND (is_true_alram OR is_false_alram) AND first_failitem NOT IN ('', 'null')
GROUP BY model, testcode, first_failitem
