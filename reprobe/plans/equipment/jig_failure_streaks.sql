-- uses: jig_verdicts
WITH islands AS (
    SELECT *, lead(insp_dt) OVER (PARTITION BY bcr_ip, jig ORDER BY event_no) AS next_at,
        row_number() OVER (PARTITION BY bcr_ip, jig ORDER BY event_no)
            - row_number() OVER (PARTITION BY bcr_ip, jig, result ORDER BY event_no) AS island
    FROM jig_verdicts
)
SELECT bcr_ip, jig, row_number() OVER (PARTITION BY bcr_ip, jig ORDER BY island)::INT AS streak_no,
    min(insp_dt) AS started_at, max(insp_dt) AS ended_at, count(*) AS fail_count,
    count(DISTINCT p_n) AS serial_count, last(next_at ORDER BY event_no) AS recovered_at
FROM islands
WHERE result = 'FAIL'
GROUP BY bcr_ip, jig, island
HAVING serial_count >= 3
