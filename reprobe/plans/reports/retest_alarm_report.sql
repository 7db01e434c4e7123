-- uses: alarm_reports_job
SELECT * EXCLUDE (report) FROM alarm_reports_job WHERE report = 'retest'
