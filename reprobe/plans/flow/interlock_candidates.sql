-- uses: unit_moves
SELECT testcode AS lead_testcode, next_testcode AS follower_testcode,
    count(DISTINCT (model, p_n)) AS unit_count,
    count(DISTINCT (model, p_n)) FILTER (gap <= test_time + 5) AS immediate_units,
    immediate_units / unit_count AS immediate_share
FROM unit_moves
WHERE testcode <> next_testcode AND result = 'PASS' AND test_time IS NOT NULL
GROUP BY testcode, next_testcode
HAVING unit_count >= 20 AND immediate_share >= 0.5
