-- The true and false retry alarms that name a failing item.
-- uses: classify_retry
SELECT * FROM classify_retry WHERE NOT is_no_alram AND first_failitem NOT IN ('', 'null')
