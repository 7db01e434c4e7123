-- uses: clean_inspections
SELECT run.error_code, count(*) AS row_count, count(*) FILTER (result = 'FAIL') AS fail_count,
    code.error_code IS NOT NULL AS is_listed, meaning
FROM clean_inspections AS run LEFT JOIN error_codes AS code ON run.error_code = code.error_code
GROUP BY ALL
