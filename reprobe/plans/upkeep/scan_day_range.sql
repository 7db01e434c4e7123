SELECT * FROM inspections WHERE dt BETWEEN 20250705 AND 20250810
