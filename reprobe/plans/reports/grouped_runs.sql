-- The numbered runs, with their place in the order that holds within a group.
-- uses: retry_groups
SELECT *, row_number() OVER (ORDER BY insp_dt, ipjig, result NULLS FIRST, error_code NULLS FIRST,
    failitem NULLS FIRST, test_time NULLS FIRST, test_name NULLS FIRST, model) AS place
FROM retry_groups
