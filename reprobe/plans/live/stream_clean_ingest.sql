-- uses: parsed_runs
SELECT DISTINCT * EXCLUDE (dt) FROM parsed_runs
