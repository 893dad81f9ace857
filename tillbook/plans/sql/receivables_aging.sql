SELECT client.name AS cliente,
       CASE WHEN age <= 0 THEN 'current' WHEN age <= 30 THEN '1-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' WHEN age > 90 THEN 'over 90' ELSE 'undated' END AS bucket,
       count(*) AS invoice_count, sum(total) - coalesce(sum(totalPaid), 0) AS owed
FROM (SELECT *, DATE '2025-09-30' - coalesce(dueDate, date) AS age FROM ${latest_invoices})
WHERE status IS DISTINCT FROM 'void' AND total > coalesce(totalPaid, 0)
GROUP BY cliente, bucket
