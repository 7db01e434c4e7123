-- uses: clean_inspections
SELECT DISTINCT model FROM clean_inspections
