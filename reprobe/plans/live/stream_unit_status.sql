-- uses: ordered_runs[clean_inspections = parsed_runs]
SELECT model, p_n, min(insp_dt) OVER unit AS first_seen_at, insp_dt AS last_seen_at,
    testcode, line_code, result, failitem, count(*) OVER unit AS run_count,
    count(*) FILTER (result = 'FAIL') OVER unit AS fail_count
FROM ordered_runs_of_parsed_runs
WHERE model NOT IN ('', 'null')
WINDOW unit AS (PARTITION BY model, p_n)
QUALIFY event_no = max(event_no) OVER unit
