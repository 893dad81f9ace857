WITH contents AS (SELECT *, count(*) OVER (PARTITION BY nombre) AS support FROM ${baskets})
SELECT a.nombre AS product_a, b.nombre AS product_b, count(*) AS baskets, a.support AS baskets_a,
       b.support AS baskets_b, count(*) / a.support AS confidence,
       count(*) * (SELECT count(DISTINCT id) FROM contents) / (a.support * b.support) AS lift
FROM contents AS a JOIN contents AS b ON a.id = b.id AND a.nombre < b.nombre
GROUP BY a.nombre, b.nombre, a.support, b.support HAVING count(*) >= 3
