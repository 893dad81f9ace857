WITH split AS (
    SELECT record_no,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM purchase_csv
    WHERE regexp_full_match(record || ',', '(("([^"]|"")*"|[^",][^,]*|),){8}')
), typed AS (
    SELECT f, record_no, try_cast(regexp_extract(f[1], '^[+-]?\d+(\.0*)?$') AS BIGINT) AS id,
           try_cast(regexp_extract(f[2], '^\d{4}-\d\d-\d\d$') AS DATE) AS fecha, f[3] AS nombre,
           try_cast(f[4] AS DECIMAL(18, 4)) AS cantidad, try_cast(f[5] AS DECIMAL(18, 4)) AS precio,
           try_cast(f[6] AS DECIMAL(18, 4)) AS total, try_cast(f[7] AS DECIMAL(18, 4)) AS totalFact,
           f[8] AS proveedor
    FROM split
)
SELECT * EXCLUDE (f) FROM typed
WHERE [field IS NULL FOR field IN f]
    = [id IS NULL, fecha IS NULL, nombre IS NULL, cantidad IS NULL, precio IS NULL, total IS NULL,
       totalFact IS NULL, proveedor IS NULL]
