SELECT table_name, row_id,
       if(column_name = 'plate', left(replace(value, '-', ''), 7), translate(value, '.-', ''))
           AS clean_value,
       clean_value IS DISTINCT FROM value AS changed,
       count(value) OVER (PARTITION BY table_name, clean_value) AS n_sharing
FROM identifier
