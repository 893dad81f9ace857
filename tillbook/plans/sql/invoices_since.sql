SELECT id, date, datetime, client.name AS client,
       CASE WHEN seller IS NULL THEN 'No se ha registrado un vendedor' ELSE seller.name END
           AS seller,
       totalPaid, paymentMethod, len(items)::INT AS line_count
FROM invoices WHERE date >= DATE '2025-04-01'
