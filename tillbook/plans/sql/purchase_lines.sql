WITH chosen_bills AS (SELECT * FROM bills WHERE type = 'bill')
SELECT * FROM ${chosen_bill_lines}
