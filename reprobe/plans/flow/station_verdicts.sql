-- uses: station_runs
SELECT * FROM station_runs WHERE result IN ('PASS', 'FAIL')
