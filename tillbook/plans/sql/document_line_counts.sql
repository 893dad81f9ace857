SELECT resource, coalesce(lines, 0)::INT AS line_count, count(*) AS documents
FROM (SELECT 'invoices' AS resource, len(items) AS lines FROM ${latest_invoices}
      UNION ALL
      SELECT 'bills', len(purchases.items) FROM ${latest_bills})
GROUP BY ALL
