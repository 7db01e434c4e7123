-- uses: alarm_reports_job[alarm_summary = named_summary]
SELECT report,
    CASE report WHEN 'retry' THEN dense_rank() OVER (
        PARTITION BY report ORDER BY model DESC, test_name DESC, true_alram_rate DESC
    )::INT END AS sort_rank,
    * EXCLUDE (report)
FROM alarm_reports_job_of_named_summary
