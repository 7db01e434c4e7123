-- uses: parsed_runs
WITH gaps AS (
    SELECT *, unix_insp_dt - lag(unix_insp_dt) OVER (PARTITION BY model, p_n ORDER BY insp_dt) AS gap
    FROM parsed_runs WHERE model NOT IN ('', 'null')
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3600) OVER (PARTITION BY model, p_n ORDER BY insp_dt) AS visit
    FROM gaps
)
SELECT model, p_n, min(insp_dt) AS started_at, max(insp_dt) AS ended_at, count(*) AS run_count,
    count(*) FILTER (result = 'FAIL') AS fail_count
FROM numbered
GROUP BY model, p_n, visit
