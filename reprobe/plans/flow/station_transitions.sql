-- uses: unit_moves
SELECT model, testcode AS from_testcode, next_testcode AS to_testcode, count(*) AS moves,
    count(*) FILTER (result = 'FAIL') AS moves_after_fail, avg(gap) AS mean_gap,
    list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap, max(gap) AS max_gap
FROM unit_moves
GROUP BY ALL
