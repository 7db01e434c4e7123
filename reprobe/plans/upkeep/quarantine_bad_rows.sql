-- uses: checked_rows
SELECT * EXCLUDE (run_time, seconds) FROM checked_rows WHERE reason IS NOT NULL
