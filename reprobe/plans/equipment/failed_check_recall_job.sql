-- uses: ordered_runs
WITH verdicts AS (
    SELECT *, (p_n IN (SELECT p_n FROM check_pieces)) IS TRUE AS is_check
    FROM ordered_runs
    WHERE result IN ('PASS', 'FAIL')
), checks AS (
    SELECT bcr_ip, jig, insp_dt AS checked_at, bool_or(result = 'FAIL') AS failed
    FROM verdicts
    WHERE is_check AND bcr_ip NOT IN ('', 'null') AND jig NOT IN ('', 'null')
    GROUP BY ALL
), standing AS (
    FROM verdicts
    WHERE NOT is_check AND model NOT IN ('', 'null') AND testcode NOT IN ('', 'null')
    QUALIFY event_no = max(event_no) OVER (PARTITION BY model, p_n, testcode)
)
SELECT model, p_n, testcode, insp_dt, line_code, bcr_ip, jig, result,
    max(checked_at) FILTER (checked_at <= insp_dt) AS check_before_at,
    arg_max(failed, checked_at) FILTER (checked_at <= insp_dt) AS before_failed,
    min(checked_at) FILTER (checked_at > insp_dt) AS check_after_at,
    arg_min(failed, checked_at) FILTER (checked_at > insp_dt) AS after_failed,
    if(result = 'PASS', 'retest', 'review') AS action
FROM standing JOIN checks USING (bcr_ip, jig)
GROUP BY ALL
HAVING before_failed OR after_failed
