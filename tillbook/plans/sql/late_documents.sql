WITH delays AS (
    SELECT resource, date_trunc('month', date)::DATE AS month,
           (fetched_at::DATE - date)::INT AS delay
    FROM (SELECT 'invoices' AS resource, id, date, fetched_at FROM invoices
          UNION ALL
          SELECT 'bills', id, date, fetched_at FROM bills)
    QUALIFY row_number() OVER (PARTITION BY resource, id ORDER BY fetched_at) = 1
)
SELECT resource, month, count(*) AS documents, count(*) FILTER (delay > 3) AS late_documents,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay, max(delay) AS max_delay
FROM delays WHERE month IS NOT NULL GROUP BY resource, month
