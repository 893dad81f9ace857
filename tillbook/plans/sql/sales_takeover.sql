WITH split AS (
    SELECT record_no,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM sales_csv
    WHERE regexp_full_match(record || ',', '(("([^"]|"")*"|[^",][^,]*|),){11}')
), typed AS (
    SELECT f, try_cast(regexp_extract(f[1], '^[+-]?\d+(\.0*)?$') AS BIGINT) AS id,
           try_cast(regexp_extract(f[2], '^\d{4}-\d\d-\d\d$') AS DATE) AS fecha,
           try_strptime(regexp_extract(f[3], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                        '%Y-%m-%d %H:%M:%S') AS hora,
           f[4] AS nombre, try_cast(f[5] AS DECIMAL(18, 4)) AS precio,
           try_cast(f[6] AS DECIMAL(18, 4)) AS cantidad, try_cast(f[7] AS DECIMAL(18, 4)) AS total,
           f[8] AS cliente, try_cast(f[9] AS DECIMAL(18, 4)) AS totalFact, f[10] AS metodo,
           f[11] AS vendedor, record_no
    FROM split
), sales_history AS (
    SELECT * EXCLUDE (f, record_no),
           (row_number() OVER (PARTITION BY id ORDER BY record_no) - 1)::INT AS line_no, record_no
    FROM typed
    WHERE id IS NOT NULL AND [f[n] IS NULL FOR n IN [2, 3, 5, 6, 7, 9]]
        = [fecha IS NULL, hora IS NULL, precio IS NULL, cantidad IS NULL, total IS NULL,
           totalFact IS NULL]
)
SELECT * FROM ${sales_incremental_load}
