WITH spellings AS (
    SELECT nombre,
           trim(regexp_replace(upper(nfc_normalize(nombre)), '[ \t\r\n]+', ' ', 'g'), ' ')
               AS normal_form,
           count(*) AS line_count
    FROM (SELECT nombre FROM purchase_history UNION ALL SELECT nombre FROM sales_history)
    WHERE nombre IS NOT NULL GROUP BY nombre
)
SELECT *, first(nombre) OVER (PARTITION BY normal_form ORDER BY line_count DESC, nombre)
              AS preferred_name
FROM spellings
QUALIFY count(*) OVER (PARTITION BY normal_form) > 1
