WITH costed_lines AS ${purchases_incremental_load}
SELECT * FROM ${costs}
