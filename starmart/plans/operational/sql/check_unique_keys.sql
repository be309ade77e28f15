SELECT table_name, column_name, value AS key_value, count(*) AS n_rows, min(row_id) AS first_id
FROM identifier GROUP BY 1, 2, 3 HAVING count(value) > 1
