-- uses: clean_inspections
WITH delays AS (
    SELECT line_code, (try_strptime(dt::TEXT, '%Y%m%d')::DATE - insp_dt::DATE)::INT AS delay_days,
        count(*) AS run_count
    FROM (SELECT * REPLACE (if(length(dt::TEXT) = 8, dt, NULL) AS dt) FROM clean_inspections)
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(run_count) FILTER (delay_days <= own.delay_days) / sum(run_count)
    FROM delays WHERE line_code IS NOT DISTINCT FROM own.line_code
) AS filed_share
FROM delays AS own
