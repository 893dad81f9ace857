SELECT *, sum(bought - sold) OVER (PARTITION BY nombre ORDER BY fecha) AS balance
FROM (SELECT nombre, fecha, coalesce(sum(bought), 0) AS bought, coalesce(sum(sold), 0) AS sold
      FROM (SELECT nombre, fecha, cantidad AS bought FROM purchase_history
            UNION ALL BY NAME
            SELECT nombre, fecha, cantidad AS sold FROM sales_history)
      WHERE nombre IS NOT NULL AND fecha IS NOT NULL GROUP BY ALL)
