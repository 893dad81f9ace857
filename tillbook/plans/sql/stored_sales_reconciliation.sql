WITH stored AS (
    SELECT id, count(*) AS stored_lines, coalesce(sum(total), 0) AS stored_total,
           bool_or(fecha BETWEEN DATE '2024-12-20' AND DATE '2025-01-05') AS in_period
    FROM sales_history GROUP BY id
), source AS (
    SELECT id, coalesce(len(items), 0) AS source_lines,
           coalesce(list_sum([line.total FOR line IN items]), 0) AS source_total,
           date BETWEEN DATE '2024-12-20' AND DATE '2025-01-05' AS in_period
    FROM ${latest_invoices}
)
SELECT id, stored_lines, stored_total, source_lines, source_total,
       CASE WHEN source.id IS NULL THEN 'stored_only'
            WHEN stored.id IS NULL THEN 'source_only'
            WHEN stored_lines = source_lines AND stored_total = source_total THEN 'equal'
            ELSE 'different' END AS verdict
FROM stored FULL JOIN source USING (id)
WHERE stored.in_period OR source.in_period
