-- uses: clean_inspections
WITH units AS (
    SELECT model, min(insp_dt) AS entered_at, max(insp_dt) AS left_at
    FROM clean_inspections WHERE model NOT IN ('', 'null') GROUP BY model, p_n
), hours AS (
    SELECT model, unnest(generate_series(
        TIMESTAMP '2025-07-07 07:00:00', TIMESTAMP '2025-08-09 07:00:00', INTERVAL 1 HOUR
    )) AS hour_at
    FROM (SELECT DISTINCT model FROM units)
)
SELECT model, hour_at,
    count(*) FILTER (entered_at <= hour_at AND left_at > hour_at) AS units_in_process,
    count(*) FILTER (entered_at <= hour_at) AS entered_so_far,
    count(*) FILTER (left_at <= hour_at) AS left_so_far
FROM hours JOIN units USING (model)
GROUP BY ALL
