-- The raw log with its time and its test time read, and the reason, if any, to reject the row.
SELECT *,
    CASE WHEN regexp_full_match(insp_dt, '[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
        AND NOT starts_with(insp_dt, '0000')
        THEN try_strptime(insp_dt, '%Y%m%d%H%M%S') END AS run_time,
    CASE WHEN regexp_full_match(test_time, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(test_time AS DOUBLE))
        THEN try_cast(test_time AS DOUBLE) END AS seconds,
    CASE WHEN coalesce(p_n, '') IN ('', 'null') THEN 'blank_serial'
        WHEN run_time IS NULL THEN 'bad_time' END AS reason
FROM inspections
