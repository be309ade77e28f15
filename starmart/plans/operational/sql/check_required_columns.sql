WITH cell(table_name, column_name, value) AS (
    SELECT 'passenger_signup', unnest(['passenger_id', 'name', 'tax_id', 'birth_date']),
           unnest([passenger_id::VARCHAR, name, tax_id, birth_date])
    FROM passenger_signup
    UNION ALL
    SELECT 'event_feed', unnest(['event_date', 'event_name', 'city', 'state']),
           unnest([event_date, event_name, city, state])
    FROM event_feed
    UNION ALL
    SELECT 'ticket', unnest(['paid_at', 'passenger_id', 'trip_id']),
           unnest([paid_at::VARCHAR, passenger_id::VARCHAR, trip_id::VARCHAR])
    FROM ticket
),
required(table_name, column_name) AS (
    SELECT 'passenger_signup', unnest(['passenger_id', 'name', 'tax_id', 'birth_date'])
    UNION ALL SELECT 'event_feed', unnest(['event_date', 'event_name', 'city', 'state'])
    UNION ALL SELECT 'ticket', unnest(['paid_at', 'passenger_id', 'trip_id'])
)
SELECT r.table_name, r.column_name, count(c.column_name) AS n_rows,
       n_rows - count(value) AS n_null, count(*) FILTER (value = '') AS n_empty,
       n_null = 0 AS passed
FROM required r LEFT JOIN cell c ON c.table_name = r.table_name AND c.column_name = r.column_name
GROUP BY 1, 2
