-- uses: named_alarms
WITH weeks AS (
    SELECT testcode, first_failitem, date_trunc('week', insp_dt - INTERVAL 7 HOUR)::DATE AS week_start,
        count(*) AS alarms, count(*) FILTER (is_true_alram) AS true_alarms
    FROM named_alarms GROUP BY ALL
), compared AS (
    SELECT latest.*, sum(past.alarms)::BIGINT AS earlier_alarms,
        sum(past.true_alarms)::BIGINT AS earlier_true
    FROM weeks AS latest JOIN weeks AS past USING (testcode, first_failitem)
    WHERE past.week_start < latest.week_start
    GROUP BY ALL
)
SELECT * EXCLUDE (p),
    if(true_alarms * earlier_alarms = earlier_true * alarms, 0,
        (true_alarms / alarms - earlier_true / earlier_alarms)
            / sqrt(p * (1 - p) * (1 / alarms + 1 / earlier_alarms))) AS z_score,
    abs(round(z_score, 6)) > 3 AS has_drifted
FROM (SELECT *, (true_alarms + earlier_true) / (alarms + earlier_alarms) AS p FROM compared)
