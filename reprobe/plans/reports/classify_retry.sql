-- uses: classified_groups
SELECT * EXCLUDE (report) RENAME (group_no AS retry_gid) FROM classified_groups WHERE report = 'retry'
