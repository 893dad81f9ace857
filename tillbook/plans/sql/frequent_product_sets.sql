WITH contents AS ${baskets},
twos AS (
    SELECT id, [a.nombre, b.nombre] AS products
    FROM contents AS a JOIN contents AS b USING (id) WHERE a.nombre < b.nombre
    QUALIFY count(*) OVER (PARTITION BY products) >= 8
), threes AS (
    SELECT id, twos.products || [nombre] AS products
    FROM twos JOIN contents USING (id) WHERE twos.products[2] < nombre
    QUALIFY count(*) OVER (PARTITION BY twos.products, nombre) >= 8
), fours AS (
    SELECT id, threes.products || [nombre] AS products
    FROM threes JOIN contents USING (id) WHERE threes.products[3] < nombre
    QUALIFY count(*) OVER (PARTITION BY threes.products, nombre) >= 8
)
SELECT products[1] AS product_1, products[2] AS product_2, products[3] AS product_3,
       products[4] AS product_4, len(products)::INT AS set_size, count(*) AS baskets
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY products
