-- uses: ordered_runs
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY model, p_n, testcode ORDER BY event_no) > 1 AS again
    FROM ordered_runs WHERE model NOT IN ('', 'null') AND testcode NOT IN ('', 'null')
), levels AS (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM runs LEFT JOIN line_info USING (line_code)
)
SELECT depth, if(depth > 0, factory, NULL) AS factory, if(depth > 1, maker, NULL) AS maker,
    if(depth > 2, ltype, NULL) AS ltype, if(depth > 3, line_code, NULL) AS line_code,
    count(*) AS run_count, count(*) FILTER (again) AS repeat_runs,
    coalesce(sum(test_time) FILTER (test_time > 0), 0) AS run_seconds,
    coalesce(sum(test_time) FILTER (test_time > 0 AND again), 0) AS repeat_seconds
FROM levels
GROUP BY ALL
