WITH RECURSIVE labels AS (
    SELECT DISTINCT p_n, cn, imeino FROM inspections WHERE p_n NOT IN ('', 'null', 'NULL', 'NO READ')
), links AS (
    SELECT a.p_n AS one, b.p_n AS other FROM labels AS a JOIN labels AS b USING (cn)
    WHERE cn NOT IN ('', 'null')
    UNION
    SELECT a.p_n, b.p_n FROM labels AS a JOIN labels AS b USING (imeino)
    WHERE imeino NOT IN ('', 'null')
), reach AS (
    SELECT p_n, p_n AS member FROM labels
    UNION
    SELECT p_n, other FROM reach JOIN links ON member = one
)
SELECT p_n, min(member) AS group_serial, count(*) AS group_size FROM reach GROUP BY p_n
