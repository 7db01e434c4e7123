-- uses: ordered_runs, station_sequence
SELECT run.*, step.test_seq - (testcode IN ('TOP31', 'TOP51'))::INT AS test_seq,
    (testcode IN ('TOP31', 'TOP51'))::INT AS inter_test_seq
FROM ordered_runs AS run JOIN station_sequence AS step USING (model, testcode)
