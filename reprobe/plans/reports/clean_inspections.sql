-- uses: parsed_runs
SELECT * FROM parsed_runs
WHERE insp_dt BETWEEN TIMESTAMP '2025-07-07 07:00:00' AND TIMESTAMP '2025-08-09 07:00:00'
