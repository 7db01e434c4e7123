-- uses: clean_inspections, top_models
SELECT DISTINCT model, testcode
FROM clean_inspections JOIN top_models USING (model)
WHERE error_code = 'E034'
