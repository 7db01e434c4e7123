-- uses: checked_rows
WITH marked AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no,
        coalesce(p_n, '') IN ('', 'null', 'NULL', 'NO READ') AS is_lost
    FROM checked_rows
), numbers AS (
    SELECT row_no, is_lost, p_n, model, run_time,
        unnest(['cn', 'imeino']) AS kind, unnest([cn, imeino]) AS number
    FROM marked
), candidates AS (
    SELECT lost.row_no, other.p_n, abs(date_diff('second', lost.run_time, other.run_time)) AS gap
    FROM (FROM numbers WHERE is_lost) AS lost
    JOIN (FROM numbers WHERE NOT is_lost) AS other USING (model, kind, number)
    WHERE model NOT IN ('', 'null') AND number NOT IN ('', 'null') AND gap <= 3600
    QUALIFY gap = min(gap) OVER (PARTITION BY lost.row_no)
), nearest AS (
    SELECT row_no, min(gap) AS gap_seconds, if(min(p_n) = max(p_n), min(p_n), NULL) AS restored_p_n
    FROM candidates
    GROUP BY row_no
)
SELECT marked.* EXCLUDE (run_time, seconds, reason, row_no, is_lost), restored_p_n, gap_seconds,
    CASE WHEN gap_seconds IS NULL THEN 'unmatched' WHEN restored_p_n IS NULL THEN 'ambiguous'
        ELSE 'restored' END AS outcome
FROM marked LEFT JOIN nearest USING (row_no)
WHERE is_lost
