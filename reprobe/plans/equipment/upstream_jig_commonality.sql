-- uses: station_verdicts
WITH outcomes AS (
    SELECT model, p_n, insp_dt AS judged_at, result = 'FAIL' AS lost
    FROM station_verdicts WHERE testcode = 'TOP42'
    QUALIFY row_number() OVER (PARTITION BY model, p_n ORDER BY event_no) = 1
), models AS (
    SELECT model, count(*) AS units, count(*) FILTER (lost) AS losses FROM outcomes GROUP BY model
)
SELECT model, testcode, bcr_ip, jig, count(DISTINCT p_n) AS unit_count,
    count(DISTINCT p_n) FILTER (lost) AS failed_units,
    units - unit_count AS other_units, losses - failed_units AS other_failed,
    (failed_units / unit_count) / (nullif(other_failed, 0) / other_units) AS relative_risk
FROM station_verdicts JOIN outcomes USING (model, p_n) JOIN models USING (model)
WHERE result = 'PASS' AND insp_dt < judged_at
    AND bcr_ip NOT IN ('', 'null') AND jig NOT IN ('', 'null')
GROUP BY model, testcode, bcr_ip, jig, units, losses
