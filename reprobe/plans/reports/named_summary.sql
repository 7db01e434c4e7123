-- uses: alarm_summary
SELECT * REPLACE (
    coalesce(test_name, '0') AS test_name, coalesce(first_failitem, '0') AS first_failitem
)
FROM alarm_summary
