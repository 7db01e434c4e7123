-- uses: session_runs
SELECT * EXCLUDE (work_day, event_rank, event_no, run_no, earlier, opens) FROM session_runs
