-- uses: named_alarms
WITH items AS (
    SELECT DISTINCT p_n, testcode, retest_gid, retry_gid, first_failitem, is_true_alram,
        replace(translate(trim(split_part(piece, '=', 1), ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' ', '_') AS item
    FROM (SELECT *, unnest(string_split(first_failitem, ';')) AS piece FROM named_alarms)
)
SELECT testcode, item, count(*) AS alarms, count(*) FILTER (is_true_alram) AS true_alarms,
    avg(is_true_alram::INT) AS true_rate, count(DISTINCT first_failitem) AS spellings
FROM items
WHERE item <> ''
GROUP BY ALL
