SELECT row_number() OVER (ORDER BY table_name)::INT AS position, table_name, n_rows
FROM warehouse_size
