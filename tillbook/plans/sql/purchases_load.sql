WITH chosen_bills AS (
    SELECT id, try_cast(doc ->> 'date' AS DATE) AS date,
           try_cast(doc ->> 'total' AS DECIMAL(18, 4)) AS total,
           {'name': doc ->> '$.provider.name'} AS provider,
           {'items': [{'id': line ->> 'id',
                       'name': line ->> 'name',
                       'price': try_cast(line ->> 'price' AS DECIMAL(18, 4)),
                       'quantity': try_cast(line ->> 'quantity' AS DECIMAL(18, 4)),
                       'total': try_cast(line ->> 'total' AS DECIMAL(18, 4))}
                      FOR line IN json_extract(doc, '$.purchases.items[*]')]} AS purchases
    FROM ${first_page_copies}
    WHERE resource = 'bills' AND (doc ->> 'type') = 'bill'
)
SELECT * FROM ${chosen_bill_lines}
