-- uses: retry_alarm_report
SELECT * FROM retry_alarm_report ORDER BY model DESC, test_name DESC, true_alram_rate DESC
