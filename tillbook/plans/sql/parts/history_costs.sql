-- Each product's costs over the purchase history.
WITH costed_lines AS (SELECT * FROM purchase_history)
SELECT * FROM ${costs}
