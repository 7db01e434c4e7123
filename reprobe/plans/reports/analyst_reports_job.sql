-- uses: ranked_reports[inspections = scan_day_range]
SELECT * FROM ranked_reports_of_scan_day_range
