-- uses: retry_groups
SELECT * FROM retry_groups
QUALIFY bool_or(retest_gid > 0 OR retry_gid > 0) OVER (PARTITION BY model, p_n)
