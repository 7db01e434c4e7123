-- uses: ordered_runs
SELECT * FROM ordered_runs
WHERE result IN ('PASS', 'FAIL') AND bcr_ip NOT IN ('', 'null') AND jig NOT IN ('', 'null')
