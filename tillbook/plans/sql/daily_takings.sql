SELECT fecha, metodo, count(*) AS invoice_count, coalesce(sum(paid), 0) AS paid
FROM (SELECT fecha, metodo, id, max(totalFact) AS paid FROM sales_history GROUP BY ALL)
GROUP BY ALL
