SELECT *, count(*) OVER (PARTITION BY id, line_no) > 1 AS conflict
FROM (SELECT *, count(*) AS copies FROM sales_history GROUP BY ALL)
