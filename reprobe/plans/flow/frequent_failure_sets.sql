-- Grows frequent sets one item at a time, each with the list of baskets that hold it.
-- uses: clean_inspections
WITH RECURSIVE strikes AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY model, p_n) AS basket, failitem
    FROM clean_inspections
    WHERE result = 'FAIL' AND model NOT IN ('', 'null') AND failitem NOT IN ('', 'null')
), singles AS (
    SELECT failitem, list(basket) AS holders, (SELECT max(basket) FROM strikes) AS n
    FROM strikes GROUP BY failitem HAVING count(*) >= greatest(3, (SELECT max(basket) FROM strikes) / 500)
), grown AS (
    SELECT [failitem] AS members, holders AS baskets, len(holders) / n AS by_chance FROM singles
    UNION ALL
    SELECT list_append(members, failitem), list_intersect(baskets, holders),
        by_chance * len(holders) / n
    FROM grown JOIN singles ON failitem > members[-1]
    WHERE len(list_intersect(baskets, holders)) >= greatest(3, n / 500)
)
SELECT array_to_string(members, '|') AS items, len(members)::INT AS item_count,
    len(baskets) AS unit_count, len(baskets) / (SELECT max(basket) FROM strikes) / by_chance AS lift
FROM grown
WHERE len(members) > 1
