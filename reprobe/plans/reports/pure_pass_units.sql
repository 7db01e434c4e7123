-- uses: pass_records, modal_station_count
WITH units AS (
    SELECT model, p_n, count(*) AS model_test_dist_num FROM pass_records
    GROUP BY model, p_n HAVING count(*) = count(DISTINCT testcode)
)
SELECT model, p_n,
    row_number() OVER (PARTITION BY model, p_n ORDER BY insp_dt, testcode)::INT AS testcode_sequence,
    testcode, insp_dt, model_test_dist_num::INT AS pn_test_num
FROM units
JOIN modal_station_count USING (model, model_test_dist_num)
JOIN pass_records USING (model, p_n)
