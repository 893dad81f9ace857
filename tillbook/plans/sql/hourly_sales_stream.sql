SELECT date_trunc('hour', datetime) AS hour_start, count(*) AS invoice_count,
       coalesce(sum(len(items)), 0)::BIGINT AS line_count, coalesce(sum(totalPaid), 0) AS paid
FROM (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1)
WHERE datetime IS NOT NULL GROUP BY hour_start
