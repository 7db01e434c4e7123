-- uses: checked_rows[inspections = late_uploads]
SELECT * EXCLUDE (run_time, seconds, reason), count(*) OVER run AS versions
FROM checked_rows_of_late_uploads
WHERE reason IS NULL
WINDOW run AS (PARTITION BY p_n, testcode, insp_dt, bcr_ip, jig)
QUALIFY row_number() OVER (run ORDER BY received_at DESC, upload_id DESC) = 1
