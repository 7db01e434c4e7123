-- uses: attempts
SELECT testcode, attempt::INT AS attempt, count(*) AS reached,
    count(*) FILTER (result = 'PASS') AS recovered, avg((result = 'PASS')::INT) AS recovery_rate
FROM attempts
WHERE attempt >= 2 AND earlier_passes = 0
GROUP BY ALL
