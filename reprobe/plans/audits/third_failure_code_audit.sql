-- uses: ordered_runs
WITH verdicts AS (
    SELECT line_code, testcode, coalesce(error_code = 'E033', false) AS marked,
        count(*) FILTER (result = 'FAIL')
            OVER (PARTITION BY model, p_n, testcode ORDER BY event_no ROWS 2 PRECEDING) = 3 AS due
    FROM ordered_runs WHERE result IN ('PASS', 'FAIL')
)
SELECT line_code, testcode, count(*) FILTER (due AND marked) AS due_marked,
    count(*) FILTER (due AND NOT marked) AS due_unmarked,
    count(*) FILTER (marked AND NOT due) AS marked_not_due
FROM verdicts
WHERE due OR marked
GROUP BY ALL
