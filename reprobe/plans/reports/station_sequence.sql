-- uses: pure_pass_units
SELECT model, testcode_sequence AS test_seq, testcode, count(*) AS sequence_count
FROM pure_pass_units
GROUP BY model, testcode_sequence, testcode
QUALIFY row_number() OVER (PARTITION BY model, test_seq ORDER BY sequence_count DESC, testcode) = 1
