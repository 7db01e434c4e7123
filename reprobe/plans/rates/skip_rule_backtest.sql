-- uses: named_alarms
WITH alarms AS (
    SELECT *, insp_dt >= TIMESTAMP '2025-07-28 07:00:00' AS late,
        unnest([50, 60, 70, 80, 90, 100]) AS threshold_pct
    FROM named_alarms
), ruled AS (
    SELECT *, count(*) FILTER (NOT late) OVER item >= 5
        AND 100 * count(*) FILTER (NOT late AND is_true_alram) OVER item
            >= threshold_pct * count(*) FILTER (NOT late) OVER item AS has_rule
    FROM alarms
    WINDOW item AS (PARTITION BY threshold_pct, model, testcode, first_failitem)
)
SELECT threshold_pct,
    count(DISTINCT (model, testcode, first_failitem)) FILTER (has_rule) AS rule_count,
    count(*) FILTER (has_rule AND late AND is_true_alram) AS rightly_skipped,
    count(*) FILTER (has_rule AND late AND is_false_alram) AS wrongly_skipped,
    coalesce(sum(test_num - 1) FILTER (has_rule AND late), 0)::BIGINT AS runs_saved,
    count(*) FILTER (NOT has_rule AND late AND is_true_alram) AS true_missed
FROM (SELECT unnest([50, 60, 70, 80, 90, 100]) AS threshold_pct) LEFT JOIN ruled USING (threshold_pct)
GROUP BY ALL
