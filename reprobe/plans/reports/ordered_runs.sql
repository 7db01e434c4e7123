-- The cleaned runs dated by work day, with their place in event order: identical runs share an
-- event_rank, and have an event_no each.
-- uses: clean_inspections
SELECT *, (insp_dt - INTERVAL 7 HOUR)::DATE AS work_day,
    rank() OVER events AS event_rank, row_number() OVER events AS event_no
FROM clean_inspections
WINDOW events AS (
    ORDER BY insp_dt, testcode NULLS FIRST, bcr_ip NULLS FIRST, jig NULLS FIRST,
        result NULLS FIRST, error_code NULLS FIRST, failitem NULLS FIRST, test_time NULLS FIRST,
        test_name NULLS FIRST, model NULLS FIRST, p_n, line_code NULLS FIRST, dt NULLS FIRST
)
