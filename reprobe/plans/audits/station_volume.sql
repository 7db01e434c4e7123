-- uses: clean_inspections, top_models
SELECT model, test_name, testcode, count(*) AS test_number,
    rank() OVER (PARTITION BY model ORDER BY count(*) DESC)::INT AS volume_rank
FROM clean_inspections JOIN top_models USING (model)
GROUP BY model, test_name, testcode
