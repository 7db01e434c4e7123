-- Each stepped run with its place in its unit's history, the run before it and its session.
-- uses: stepped_runs
WITH followed AS (
    SELECT *, row_number() OVER unit AS run_no,
        coalesce(lag(test_seq) OVER unit, 0) AS pre_test_seq,
        unix_insp_dt - lag(unix_insp_dt) OVER unit AS insp_dt_diff,
        lag({'testcode': testcode, 'result': result, 'failitem': failitem}) OVER unit AS earlier
    FROM stepped_runs
    WINDOW unit AS (PARTITION BY model, p_n ORDER BY event_rank, test_seq)
), marked AS (
    SELECT *, coalesce(insp_dt_diff > 3600 AND pre_test_seq >= test_seq, false) AS opens FROM followed
)
SELECT *, sum(opens::INT) OVER (PARTITION BY model, p_n ORDER BY run_no)::BIGINT AS retest_gid
FROM marked
