WITH months AS (
    SELECT provider.name AS proveedor, date_trunc('month', date)::DATE AS month,
           count(*) AS bill_count, coalesce(sum(total), 0) AS spend
    FROM ${latest_bills} WHERE date IS NOT NULL GROUP BY ALL
)
SELECT m.*, coalesce(before.spend, 0) AS previous_spend,
       sum(m.spend) OVER (PARTITION BY m.proveedor, year(m.month) ORDER BY m.month) AS year_to_date
FROM months AS m
LEFT JOIN months AS before
    ON before.proveedor IS NOT DISTINCT FROM m.proveedor
    AND before.month = m.month - INTERVAL 1 MONTH
