-- uses: alarm_summary, alarm_summary[inspections = merge_late_uploads]
WITH sides AS (
    SELECT report, model, test_name, testcode, first_failitem,
        max(true_alram_inputnum) FILTER (is_old) AS old_true,
        max(false_alram_inputnum) FILTER (is_old) AS old_false,
        max(no_alram_inputnum) FILTER (is_old) AS old_no,
        max(true_alram_inputnum) FILTER (NOT is_old) AS new_true,
        max(false_alram_inputnum) FILTER (NOT is_old) AS new_false,
        max(no_alram_inputnum) FILTER (NOT is_old) AS new_no
    FROM (
        SELECT *, true AS is_old FROM alarm_summary
        UNION ALL
        SELECT *, false FROM alarm_summary_of_merge_late_uploads
    )
    GROUP BY ALL
)
SELECT report, model, test_name, testcode, first_failitem,
    CASE WHEN old_true IS NULL THEN 'added' WHEN new_true IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    old_true, old_false, old_no, new_true, new_false, new_no
FROM sides
WHERE [old_true, old_false, old_no] IS DISTINCT FROM [new_true, new_false, new_no]
