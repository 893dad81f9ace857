WITH changes AS (
    SELECT *, (date, status, total, totalPaid, paymentMethod, items) AS state FROM invoices
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY fetched_at)
)
SELECT id, (row_number() OVER copies)::INT AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER copies AS valid_to, date, status, total, totalPaid, paymentMethod
FROM changes
WINDOW copies AS (PARTITION BY id ORDER BY fetched_at)
