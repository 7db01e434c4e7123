-- uses: session_runs, station_sequence
WITH units AS (
    SELECT model, p_n, max(test_seq) AS highest_seq,
        count(*) FILTER (test_seq < pre_test_seq AND insp_dt_diff BETWEEN 1 AND 3600
            AND earlier.testcode <> testcode) AS backward_moves
    FROM session_runs GROUP BY ALL
), skipped AS (
    SELECT model, p_n, testcode FROM units JOIN station_sequence USING (model)
    WHERE test_seq - (testcode IN ('TOP31', 'TOP51'))::INT < highest_seq
    EXCEPT
    SELECT model, p_n, testcode FROM session_runs
)
SELECT model, p_n, highest_seq, count(testcode) AS skipped_count,
    coalesce(string_agg(testcode, ',' ORDER BY testcode), '') AS skipped_stations, backward_moves
FROM units LEFT JOIN skipped USING (model, p_n)
GROUP BY ALL
HAVING skipped_count > 0 OR backward_moves > 0
