-- uses: attempts
SELECT testcode, ipjig <> pre_ipjig AS jig_changed, count(*) AS repeats,
    count(*) FILTER (result = 'PASS') AS passes, avg((result = 'PASS')::INT) AS pass_rate
FROM attempts
WHERE pre_result = 'FAIL'
GROUP BY ALL
