-- uses: classify_retry
WITH days AS (
    SELECT model, testcode, (insp_dt - INTERVAL 7 HOUR)::DATE AS work_day,
        count(*) FILTER (is_true_alram) AS true_alarms,
        count(*) FILTER (is_false_alram) AS false_alarms,
        count(*) FILTER (is_no_alram) AS no_alarms
    FROM classify_retry GROUP BY ALL
)
SELECT today.*, sum(past.true_alarms) / nullif(sum(past.true_alarms + past.false_alarms), 0) AS rate_7d
FROM days AS today JOIN days AS past USING (model, testcode)
WHERE past.work_day BETWEEN today.work_day - 6 AND today.work_day
GROUP BY ALL
