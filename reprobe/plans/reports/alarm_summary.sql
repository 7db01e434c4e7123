-- uses: classified_groups
WITH sums AS (
    SELECT report, model, test_name, testcode, first_failitem,
        count(*) FILTER (is_true_alram) AS true_groups,
        count(*) FILTER (is_false_alram) AS false_groups,
        count(*) FILTER (is_no_alram) AS no_groups,
        coalesce(sum(test_num) FILTER (is_true_alram), 0)::BIGINT AS true_runs,
        coalesce(sum(test_num) FILTER (is_false_alram), 0)::BIGINT AS false_runs,
        coalesce(sum(test_num) FILTER (is_no_alram), 0)::BIGINT AS no_runs,
        coalesce(sum(test_time_sum) FILTER (is_true_alram), 0) AS true_time,
        coalesce(sum(test_time_sum) FILTER (is_false_alram), 0) AS false_time,
        coalesce(sum(test_time_sum) FILTER (is_no_alram), 0) AS no_time,
        count(*) FILTER (is_changed_ipjig) AS changed_ipjig_sum
    FROM classified_groups
    GROUP BY ALL
)
SELECT report, model, test_name, testcode, first_failitem,
    true_groups AS true_alram_inputnum, false_groups AS false_alram_inputnum,
    true_runs AS true_alram_testnum, false_runs AS false_alram_testnum,
    true_time AS true_alram_testtime_sum, false_time AS false_alram_testtime_sum,
    changed_ipjig_sum,
    if(true_runs = 0, 0, round(100 * true_time / true_runs) / 100) AS true_alram_testtime_avg,
    if(false_runs = 0, 0, round(100 * false_time / false_runs) / 100) AS false_alram_testtime_avg,
    if(true_groups = 0, 0, round(100 * true_groups / (true_groups + false_groups)) / 100)
        AS true_alram_rate,
    no_groups AS no_alram_inputnum, no_runs AS no_alram_testnum, no_time AS no_alram_testtime_sum,
    if(no_runs = 0, 0, round(100 * no_time / no_runs) / 100) AS no_alram_testtime_avg
FROM sums
