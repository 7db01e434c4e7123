-- uses: clean_inspections, retry_stations
SELECT run.* FROM clean_inspections AS run JOIN retry_stations USING (model, testcode)
WHERE result = 'PASS'
