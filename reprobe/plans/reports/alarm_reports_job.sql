-- uses: alarm_summary
SELECT report, model, testcode,
    failing.* EXCLUDE (report, model, testcode,
        no_alram_inputnum, no_alram_testnum, no_alram_testtime_sum, no_alram_testtime_avg),
    passing.no_alram_inputnum, passing.no_alram_testnum,
    passing.no_alram_testtime_sum, passing.no_alram_testtime_avg
FROM (FROM alarm_summary WHERE first_failitem <> testcode) AS failing
LEFT JOIN (FROM alarm_summary WHERE first_failitem = testcode) AS passing
    USING (report, model, testcode)
