-- A review that is neither for nor against an item changes nothing. Of the others, those count
-- that disagree with the one before.
-- uses: classify_retry, classify_retest
WITH both_reports AS (
    SELECT 'retry' AS report, * FROM classify_retry
    UNION ALL BY NAME
    SELECT 'retest' AS report, * FROM classify_retest
), opinions AS (
    SELECT report, model, testcode, first_failitem, review,
        count(*) AS alarms, count(*) FILTER (is_true_alram) AS true_alarms,
        100 * true_alarms >= 80 * alarms AS is_for
    FROM both_reports JOIN generate_series(
        TIMESTAMP '2025-07-14 07:00:00', TIMESTAMP '2025-08-11 07:00:00', INTERVAL 7 DAY
    ) AS reviews(review) ON insp_dt >= review - INTERVAL 14 DAY AND insp_dt < review
    WHERE NOT is_no_alram AND first_failitem NOT IN ('', 'null')
    GROUP BY report, model, testcode, first_failitem, review
    HAVING alarms >= 5 AND (is_for OR 100 * true_alarms < 70 * alarms)
), turns AS (
    FROM opinions
    QUALIFY is_for <> lag(is_for, 1, false)
        OVER (PARTITION BY report, model, testcode, first_failitem ORDER BY review)
)
SELECT report, model, testcode, first_failitem, ((row_number() OVER item + 1) // 2)::INT AS rule_no,
    review AS valid_from, lead(review) OVER item AS valid_to, alarms, true_alarms
FROM turns
WINDOW item AS (PARTITION BY report, model, testcode, first_failitem ORDER BY review)
QUALIFY is_for
