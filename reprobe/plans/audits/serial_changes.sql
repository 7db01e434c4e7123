-- uses: clean_inspections[inspections = respelt_log]
-- uses: device_identity_groups[inspections = respelt_log]
WITH successions AS (
    SELECT group_serial, model, lag(p_n) OVER device AS old_serial, p_n AS new_serial,
        lag(max(insp_dt)) OVER device AS left_at, min(insp_dt) AS returned_at
    FROM clean_inspections_of_respelt_log JOIN device_identity_groups_of_respelt_log USING (p_n)
    GROUP BY group_serial, model, p_n
    WINDOW device AS (PARTITION BY group_serial, model ORDER BY min(insp_dt), p_n)
)
SELECT *, date_diff('second', left_at, returned_at) AS away_seconds
FROM successions
WHERE left_at < returned_at AND EXISTS (
    FROM clean_inspections_of_respelt_log AS runs
    WHERE runs.model IS NOT DISTINCT FROM successions.model
        AND p_n = old_serial AND insp_dt = left_at AND result = 'FAIL'
)
