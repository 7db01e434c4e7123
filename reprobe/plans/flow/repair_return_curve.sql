-- uses: clean_inspections
WITH moments AS (
    SELECT model, unix_insp_dt AS seen, bool_or(error_code = 'E033') AS ejected,
        lead(unix_insp_dt) OVER (PARTITION BY model, p_n ORDER BY unix_insp_dt) AS back
    FROM clean_inspections WHERE model NOT IN ('', 'null') GROUP BY model, p_n, unix_insp_dt
), durations AS (
    SELECT model, coalesce(back, epoch(TIMESTAMP '2025-08-09 07:00:00')) - seen AS seconds,
        count(*) AS ended, count(back) AS came_back
    FROM moments WHERE ejected GROUP BY ALL
), risks AS (
    SELECT *, sum(ended) OVER (PARTITION BY model ORDER BY seconds DESC) AS at_risk FROM durations
)
SELECT model, after_hours, sum(ended)::BIGINT AS ejections,
    coalesce(sum(came_back) FILTER (seconds <= after_hours * 3600), 0)::BIGINT AS returned,
    coalesce(product(1 - came_back / at_risk) FILTER (seconds <= after_hours * 3600), 1) AS still_away
FROM (SELECT *, unnest([1, 2, 4, 8, 24, 72]) AS after_hours FROM risks)
GROUP BY ALL
