-- uses: edition_logs
SELECT * EXCLUDE (edition) FROM edition_logs WHERE edition = DATE '2025-07-06'
