SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY invoice_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT cliente, (DATE '2024-12-31' - max(fecha))::INT AS recency_days,
             count(DISTINCT id) AS invoice_count, coalesce(sum(total), 0) AS spend
      FROM sales_history WHERE cliente IS NOT NULL AND fecha <= DATE '2024-12-31' GROUP BY cliente)
