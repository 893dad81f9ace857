SELECT *, (rank() OVER (PARTITION BY month ORDER BY revenue DESC))::INT AS revenue_rank
FROM (SELECT date_trunc('month', date)::DATE AS month,
             CASE WHEN seller IS NULL THEN 'No se ha registrado un vendedor' ELSE seller.name END
                 AS vendedor,
             count(*) AS invoice_count, count(DISTINCT client.name) AS client_count,
             coalesce(sum(list_sum([line.total FOR line IN items])), 0) AS revenue
      FROM ${latest_invoices} WHERE date IS NOT NULL GROUP BY month, vendedor)
