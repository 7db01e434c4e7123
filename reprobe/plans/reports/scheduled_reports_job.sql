-- uses: alarm_reports_job[inspections = first_edition_log]
-- uses: alarm_reports_job[inspections = second_edition_log]
-- uses: alarm_reports_job[inspections = third_edition_log]
-- uses: alarm_reports_job[inspections = merge_late_uploads]
SELECT DATE '2025-07-06' AS edition, * FROM alarm_reports_job_of_first_edition_log
UNION ALL
SELECT DATE '2025-07-20', * FROM alarm_reports_job_of_second_edition_log
UNION ALL
SELECT DATE '2025-08-03', * FROM alarm_reports_job_of_third_edition_log
UNION ALL
SELECT DATE '2025-08-17', * FROM alarm_reports_job_of_merge_late_uploads
