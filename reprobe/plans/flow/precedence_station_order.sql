-- uses: pass_records
WITH firsts AS (
    SELECT model, p_n, testcode, min(insp_dt) AS first_at FROM pass_records GROUP BY ALL
), duels AS (
    SELECT model, a.testcode, b.testcode AS other, count(*) AS units,
        count(*) FILTER (a.first_at < b.first_at) > count(*) FILTER (a.first_at > b.first_at) AS leads
    FROM firsts AS a JOIN firsts AS b USING (model, p_n)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY model ORDER BY stations_after DESC, testcode)::INT AS test_seq
FROM (
    SELECT model, testcode, max(units) AS unit_count, count(*) FILTER (leads) AS stations_after
    FROM duels GROUP BY ALL
)
