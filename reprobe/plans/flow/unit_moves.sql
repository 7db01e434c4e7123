-- Every two consecutive runs of a unit.
-- uses: station_runs
SELECT model, p_n, testcode, result, test_time, lead(testcode) OVER unit AS next_testcode,
    lead(unix_insp_dt) OVER unit - unix_insp_dt AS gap
FROM station_runs
WINDOW unit AS (PARTITION BY model, p_n ORDER BY event_no)
QUALIFY gap IS NOT NULL
