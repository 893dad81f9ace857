SELECT nombre, coalesce(c.n, 0) AS catalog_rows, coalesce(p.n, 0) AS purchase_rows,
       coalesce(s.n, 0) AS sales_rows, coalesce(p.total, 0) AS purchase_total,
       coalesce(s.total, 0) AS sales_total
FROM (SELECT name AS nombre, count(*) AS n FROM catalog_items GROUP BY ALL) AS c
FULL JOIN (SELECT nombre, count(*) AS n, sum(total) AS total
           FROM purchase_history GROUP BY ALL) AS p
    USING (nombre)
FULL JOIN (SELECT nombre, count(*) AS n, sum(total) AS total
           FROM sales_history GROUP BY ALL) AS s
    USING (nombre)
WHERE nombre IS NOT NULL AND (c.n IS NULL OR p.n IS NULL OR s.n IS NULL)
