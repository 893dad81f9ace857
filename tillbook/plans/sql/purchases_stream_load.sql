WITH chosen_bills AS ${latest_bills}
SELECT * FROM ${chosen_bill_lines}
