WITH cell(table_name, column_name, row_id, value, max_length) AS (
    SELECT *, if(column_name = 'plate', 7, 11) FROM identifier
    UNION ALL SELECT 'employee', 'name', employee_id, name, 100 FROM employee
    UNION ALL SELECT 'passenger', 'name', passenger_id, name, 100 FROM passenger
    UNION ALL SELECT 'passenger_signup', 'name', signup_id, name, 100 FROM passenger_signup
    UNION ALL SELECT 'address', 'postcode', address_id, postcode, 8 FROM address
    UNION ALL SELECT 'address', 'state', address_id, state, 2 FROM address
    UNION ALL SELECT 'event_feed', 'event_name', line_no, event_name, 200 FROM event_feed
    UNION ALL SELECT 'event_feed', 'city', line_no, city, 100 FROM event_feed
    UNION ALL SELECT 'event_feed', 'state', line_no, state, 2 FROM event_feed
    UNION ALL SELECT 'event_feed', 'category', line_no, category, 100 FROM event_feed
)
SELECT table_name, column_name, row_id, max_length, length(rtrim(value, ' '))::INT AS actual_length
FROM cell WHERE actual_length > max_length
