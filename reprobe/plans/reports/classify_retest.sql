-- uses: classified_groups
SELECT * EXCLUDE (report, group_no) FROM classified_groups WHERE report = 'retest'
