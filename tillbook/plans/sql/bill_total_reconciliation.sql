SELECT id AS bill_id, date AS fecha, provider.name AS proveedor, total AS totalFact,
       len(purchases.items)::INT AS line_count,
       coalesce(list_sum([line.total FOR line IN purchases.items]), 0) AS lines_total,
       total - lines_total AS difference
FROM ${latest_bills}
WHERE line_count > 0 AND difference IS DISTINCT FROM 0
