SELECT * FROM (
    SELECT id, unnest([
        CASE WHEN date IS NULL OR datetime IS NULL THEN 'no_date' END,
        CASE WHEN client.name IS NULL THEN 'no_client' END,
        CASE WHEN total IS NULL OR totalPaid IS NULL THEN 'no_amount' END,
        CASE WHEN coalesce(len(items), 0) = 0 THEN 'no_lines' END,
        CASE WHEN len([1 FOR line IN items IF line.name IS NULL OR line.price IS NULL
                       OR line.quantity IS NULL OR line.total IS NULL]) > 0
             THEN 'incomplete_line' END,
        CASE WHEN len([1 FOR line IN items IF line.total IS NULL]) = 0
                  AND total != list_sum([line.total FOR line IN items])
             THEN 'total_mismatch' END
    ]) AS problem
    FROM ${latest_invoices}
)
WHERE problem IS NOT NULL
