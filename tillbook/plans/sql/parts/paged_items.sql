-- The attributes of the last copy of each item in the pages.
SELECT id, doc ->> 'name' AS nombre,
       CASE WHEN len(json_keys(doc, 'inventory')) != 1
            THEN try_cast(doc ->> '$.inventory.availableQuantity' AS DECIMAL(18, 4)) END
           AS cantidad_x,
       doc ->> '$.customFields[1].value' AS familia,
       CASE WHEN len(json_keys(doc, 'inventory')) != 1
            THEN try_cast(doc ->> '$.inventory.initialQuantityDate' AS DATE) END AS fecha_inicial
FROM ${page_elements}
WHERE resource = 'items' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, position DESC) = 1
