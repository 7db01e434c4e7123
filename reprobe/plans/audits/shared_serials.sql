-- uses: clean_inspections
WITH spans AS (
    SELECT p_n, model, count(*) AS runs, min(insp_dt) AS first_at, max(insp_dt) AS last_at
    FROM clean_inspections WHERE model NOT IN ('', 'null') GROUP BY ALL
), concurrent AS (
    SELECT p_n FROM spans AS a JOIN spans AS b USING (p_n)
    WHERE a.model <> b.model AND a.first_at <= b.last_at AND b.first_at <= a.last_at
)
SELECT p_n, count(*) AS model_count, sum(runs)::BIGINT AS row_count,
    first(model ORDER BY first_at, model) AS first_model, p_n IN (FROM concurrent) AS is_concurrent
FROM spans
GROUP BY p_n
HAVING count(*) > 1
