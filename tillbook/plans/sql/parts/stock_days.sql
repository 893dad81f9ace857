-- Per product and day, what came in and what went out, leaving out returns.
SELECT nombre, fecha, sum(bought) AS bought, sum(spent) AS spent, sum(sold) AS sold
FROM (SELECT nombre, fecha, cantidad AS bought, total AS spent, 0 AS sold
      FROM purchase_history WHERE cantidad > 0 AND total >= 0
      UNION ALL
      SELECT nombre, fecha, 0, 0, cantidad FROM sales_history WHERE cantidad > 0)
WHERE nombre IS NOT NULL AND fecha IS NOT NULL
GROUP BY nombre, fecha
