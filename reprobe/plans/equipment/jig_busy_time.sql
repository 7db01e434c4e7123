-- Counts the open runs between every two moments at which a run begins or ends.
-- uses: clean_inspections
WITH days AS (
    SELECT day_start::DATE AS work_day, epoch(day_start) AS opens_at
    FROM range(TIMESTAMP '2025-07-07 07:00:00', TIMESTAMP '2025-08-09 07:00:00', INTERVAL 1 DAY)
        AS calendar(day_start)
), edges AS (
    SELECT bcr_ip, jig, work_day, coalesce(result = 'FAIL', false) AS is_fail, unnest([1, -1]) AS step,
        unnest([greatest(unix_insp_dt - opens_at, 0), least(unix_insp_dt - opens_at + test_time, 86400)])
            AS moment
    FROM clean_inspections JOIN days
        ON unix_insp_dt < opens_at + 86400 AND unix_insp_dt + test_time > opens_at
    WHERE bcr_ip NOT IN ('', 'null') AND jig NOT IN ('', 'null') AND test_time > 0
), stretches AS (
    SELECT bcr_ip, jig, work_day, lead(moment) OVER sweep - moment AS seconds,
        sum(step) OVER sweep AS running, sum(step * is_fail::INT) OVER sweep AS failing
    FROM edges
    WINDOW sweep AS (PARTITION BY bcr_ip, jig, work_day ORDER BY moment)
)
SELECT bcr_ip, jig, work_day, sum(seconds) FILTER (running > 0) AS busy_seconds,
    coalesce(sum(seconds) FILTER (failing > 0), 0) AS fail_seconds
FROM stretches
GROUP BY ALL
