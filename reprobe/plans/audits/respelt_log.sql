SELECT * REPLACE (upper(trim(p_n, ' ')) AS p_n) FROM inspections
