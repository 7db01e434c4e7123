-- uses: station_verdicts
WITH latest AS (
    FROM station_verdicts
    QUALIFY row_number() OVER (PARTITION BY model, p_n, testcode ORDER BY event_no DESC) = 1
)
SELECT model, p_n, latest.testcode, latest.insp_dt AS failed_at, latest.failitem, latest.line_code,
    min(final.insp_dt) AS final_pass_at
FROM latest JOIN station_verdicts AS final USING (model, p_n)
WHERE latest.result = 'FAIL' AND final.result = 'PASS' AND final.testcode = 'TOP42'
    AND final.insp_dt > latest.insp_dt
GROUP BY ALL
