-- uses: stepped_runs
SELECT * EXCLUDE (work_day, event_rank, event_no) FROM stepped_runs
