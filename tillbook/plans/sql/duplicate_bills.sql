SELECT id AS bill_id, provider.name AS proveedor, date AS fecha, total AS totalFact,
       min(id) OVER alike AS first_bill_id, count(*) OVER alike AS group_size
FROM ${latest_bills}
WHERE provider.name IS NOT NULL AND date IS NOT NULL AND total IS NOT NULL
WINDOW alike AS (PARTITION BY provider.name, date, total)
QUALIFY group_size > 1
