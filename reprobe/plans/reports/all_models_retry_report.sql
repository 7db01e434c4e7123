-- uses: retry_alarm_report[top_models = every_model]
SELECT * FROM retry_alarm_report_of_every_model
