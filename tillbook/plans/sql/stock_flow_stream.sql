WITH chosen_invoices AS ${latest_invoices},
chosen_bills AS ${latest_bills}
SELECT nombre, coalesce(sum(bought), 0) AS bought, coalesce(sum(sold), 0) AS sold,
       coalesce(sum(bought), 0) - coalesce(sum(sold), 0) AS net
FROM (SELECT nombre, cantidad AS bought FROM ${chosen_bill_lines}
      UNION ALL BY NAME
      SELECT nombre, cantidad AS sold FROM ${chosen_invoice_lines})
WHERE nombre IS NOT NULL GROUP BY nombre
