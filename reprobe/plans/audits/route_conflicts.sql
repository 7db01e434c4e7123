-- uses: clean_inspections, retry_stations, station_sequence
WITH positions AS (
    SELECT model, testcode, count(test_seq) AS position_count,
        min(test_seq) AS first_seq, max(test_seq) AS last_seq
    FROM retry_stations LEFT JOIN station_sequence USING (model, testcode)
    GROUP BY ALL
)
SELECT positions.*, count(DISTINCT [test_name]) AS name_count, count(*) AS row_count
FROM positions JOIN clean_inspections USING (model, testcode)
GROUP BY ALL
HAVING position_count <> 1 OR name_count > 1
