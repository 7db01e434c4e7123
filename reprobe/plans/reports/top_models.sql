-- uses: clean_inspections
SELECT model, count(*) AS final_test_number
FROM clean_inspections
WHERE testcode = 'TOP42'
GROUP BY model
ORDER BY final_test_number DESC, model NULLS FIRST
LIMIT 5
