SELECT nombre, count(*) AS months, regr_slope(ln(quantity), ln(price)) AS elasticity,
       regr_intercept(ln(quantity), ln(price)) AS intercept
FROM (SELECT nombre, sum(cantidad) AS quantity,
             (sum(total) * 10000)::HUGEINT // (sum(cantidad) * 10000)::HUGEINT AS price
      FROM sales_history
      WHERE nombre IS NOT NULL AND fecha IS NOT NULL AND cantidad > 0 AND total > 0
      GROUP BY nombre, date_trunc('month', fecha))
WHERE price > 0 GROUP BY nombre
HAVING count(*) >= 6 AND count(DISTINCT price) > 1 AND count(DISTINCT quantity) > 1
