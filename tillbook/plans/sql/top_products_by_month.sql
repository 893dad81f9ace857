WITH months AS ${product_months}
SELECT m.month, (row_number() OVER (PARTITION BY m.month ORDER BY m.revenue DESC, m.nombre))::INT
           AS place,
       m.nombre, m.revenue, before.revenue AS previous_revenue
FROM months AS m
LEFT JOIN months AS before ON before.nombre = m.nombre AND before.month = m.month - INTERVAL 1 MONTH
QUALIFY place <= 10
