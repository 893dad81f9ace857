SELECT id, first_fetched, fetched_at AS last_fetched, status, total, totalPaid, settled_at
FROM ${latest_invoices}
JOIN (SELECT id, min(fetched_at) AS first_fetched,
             min(fetched_at) FILTER (totalPaid >= total) AS settled_at
      FROM invoices GROUP BY id) USING (id)
