-- uses: clean_inspections
SELECT DISTINCT * REPLACE (0 AS dt) FROM clean_inspections
