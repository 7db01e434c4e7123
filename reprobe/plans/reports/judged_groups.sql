-- The groups of both reports, classified or not.
-- uses: grouped_runs
SELECT report, p_n, testcode, retest_gid,
    CASE report WHEN 'retry' THEN retry_gid END AS group_no,
    first(model ORDER BY place) AS model,
    first(test_name ORDER BY place) AS test_name,
    min(insp_dt) AS insp_dt,
    first(ipjig ORDER BY place) AS ipjig,
    CASE WHEN bool_and(result = 'PASS') THEN testcode
        ELSE first(failitem ORDER BY place) END AS first_failitem,
    count(result) > 1 AND bool_and(result = 'FAIL') AS is_true_alram,
    coalesce(bool_or(result = 'FAIL') AND bool_or(result = 'PASS'), false) AS is_false_alram,
    coalesce(bool_and(result = 'PASS'), false) AS is_no_alram,
    count(DISTINCT ipjig) > 1 AS is_changed_ipjig,
    count(result)::INT AS test_num,
    sum(test_time) AS test_time_sum,
    list({'result': result, 'failitem': failitem}) AS runs
FROM (SELECT *, unnest(['retry', 'retest']) AS report FROM grouped_runs)
GROUP BY report, p_n, testcode, retest_gid, group_no
