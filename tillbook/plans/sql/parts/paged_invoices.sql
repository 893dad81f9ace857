-- The first copy of each invoice in the pages, typed.
SELECT id, try_cast(doc ->> 'date' AS DATE) AS date,
       try_cast(doc ->> 'datetime' AS TIMESTAMP) AS datetime,
       {'name': doc ->> '$.client.name'} AS client,
       CASE WHEN json_type(doc, 'seller') = 'OBJECT' THEN {'name': doc ->> '$.seller.name'} END
           AS seller,
       try_cast(doc ->> 'totalPaid' AS DECIMAL(18, 4)) AS totalPaid,
       doc ->> 'paymentMethod' AS paymentMethod,
       [{'name': line ->> 'name',
         'price': try_cast(line ->> 'price' AS DECIMAL(18, 4)),
         'quantity': try_cast(line ->> 'quantity' AS DECIMAL(18, 4)),
         'total': try_cast(line ->> 'total' AS DECIMAL(18, 4))}
        FOR line IN json_extract(doc, '$.items[*]')] AS items
FROM ${first_page_copies}
WHERE resource = 'invoices'
