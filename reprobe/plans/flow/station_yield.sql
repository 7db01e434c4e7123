-- uses: station_verdicts
WITH visits AS (
    SELECT model, testcode, first(result ORDER BY event_no) = 'PASS' AS began_well,
        last(result ORDER BY event_no) = 'PASS' AS ended_well
    FROM station_verdicts GROUP BY model, testcode, p_n
), models AS (
    SELECT model, 1 - count(DISTINCT p_n) FILTER (result = 'FAIL') / count(DISTINCT p_n) AS straight
    FROM station_verdicts GROUP BY model
)
SELECT model, testcode, count(*) AS unit_count, count(*) FILTER (began_well) AS first_pass_units,
    count(*) FILTER (ended_well) AS final_pass_units, avg(began_well::INT) AS first_pass_yield,
    avg(ended_well::INT) AS final_yield, straight AS model_straight_yield
FROM visits JOIN models USING (model)
GROUP BY ALL
