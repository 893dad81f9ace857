-- The purchase history with each line's unit cost.
SELECT *, ((total::DECIMAL(38, 4) * 10000)::HUGEINT
           // nullif((cantidad::DECIMAL(38, 4) * 10000)::HUGEINT, 0))::BIGINT AS unit_cost
FROM purchase_history
