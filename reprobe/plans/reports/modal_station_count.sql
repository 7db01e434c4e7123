-- uses: pass_records
SELECT model, stations AS model_test_dist_num, count(*) AS unit_count
FROM (SELECT model, count(DISTINCT testcode) AS stations FROM pass_records GROUP BY model, p_n)
WHERE stations > 5
GROUP BY model, stations
QUALIFY rank() OVER (PARTITION BY model ORDER BY unit_count DESC) = 1
