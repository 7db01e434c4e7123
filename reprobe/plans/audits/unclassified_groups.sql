-- uses: judged_groups
SELECT model, testcode,
    CASE WHEN 'FAIL' IN results AND test_num = 1 THEN 'single_fail'
        WHEN 'FAIL' IN results THEN 'fail_and_other'
        WHEN 'PASS' IN results THEN 'pass_and_other'
        ELSE 'no_verdict' END AS reason,
    count(*) AS group_count, sum(len(runs))::BIGINT AS row_count
FROM (SELECT *, [run.result FOR run IN runs] AS results FROM judged_groups)
WHERE report = 'retry' AND NOT (is_true_alram OR is_false_alram OR is_no_alram)
GROUP BY ALL
