-- uses: jig_verdicts
WITH splits AS (
    SELECT bcr_ip, jig, change_day,
        count(*) FILTER (work_day < change_day) AS runs_before,
        count(*) FILTER (work_day >= change_day) AS runs_after,
        count(*) FILTER (work_day < change_day AND result = 'FAIL') / runs_before AS rate_before,
        count(*) FILTER (work_day >= change_day AND result = 'FAIL') / runs_after AS rate_after,
        runs_before * runs_after / count(*) * (rate_after - rate_before) ** 2 AS score
    FROM (SELECT DISTINCT bcr_ip, jig, work_day AS change_day FROM jig_verdicts)
    JOIN jig_verdicts USING (bcr_ip, jig)
    GROUP BY bcr_ip, jig, change_day
    HAVING runs_before > 0
)
FROM (FROM splits QUALIFY score >= (1 - 1e-9) * max(score) OVER (PARTITION BY bcr_ip, jig))
QUALIFY change_day = min(change_day) OVER (PARTITION BY bcr_ip, jig)
