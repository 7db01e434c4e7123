-- uses: judged_groups
SELECT * EXCLUDE (runs) FROM judged_groups WHERE is_true_alram OR is_false_alram OR is_no_alram
