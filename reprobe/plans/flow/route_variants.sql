-- uses: station_runs
WITH routes AS (
    SELECT model, string_agg(testcode, '>' ORDER BY first_at, testcode) AS route
    FROM (SELECT model, p_n, testcode, min(insp_dt) AS first_at FROM station_runs GROUP BY ALL)
    GROUP BY model, p_n
)
SELECT model, route, count(*) AS unit_count,
    count(*) / sum(count(*)) OVER (PARTITION BY model) AS unit_share,
    row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, route)::INT AS route_rank
FROM routes
GROUP BY model, route
