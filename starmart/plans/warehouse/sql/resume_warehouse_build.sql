SELECT table_name,
       CASE table_name
           WHEN 'fact_revenue' THEN 0
           WHEN 'fact_expense' THEN (SELECT count(*) FROM expense_fact WHERE priority = 1)
           ELSE n_rows
       END AS rows_at_stop,
       n_rows AS rows_final
FROM warehouse_size
