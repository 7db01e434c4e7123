-- uses: parsed_runs
SELECT failure.model, failure.p_n, failure.testcode, failure.insp_dt AS failed_at,
    min(pass.insp_dt) AS recovered_at, min(pass.unix_insp_dt - failure.unix_insp_dt) AS recovery_seconds
FROM (FROM parsed_runs WHERE result = 'FAIL') AS failure
LEFT JOIN (FROM parsed_runs WHERE result = 'PASS') AS pass
    ON pass.model = failure.model AND pass.p_n = failure.p_n AND pass.testcode = failure.testcode
    AND pass.unix_insp_dt BETWEEN failure.unix_insp_dt + 1 AND failure.unix_insp_dt + 3600
WHERE failure.model NOT IN ('', 'null') AND failure.testcode NOT IN ('', 'null')
GROUP BY ALL
