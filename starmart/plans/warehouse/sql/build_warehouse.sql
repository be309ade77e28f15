SELECT table_name, n_rows, total_amount::DECIMAL(30, 2) AS total_amount FROM warehouse_size
