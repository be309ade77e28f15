WITH keys(table_name, key_value) AS (
    SELECT 'vehicle', vehicle_id::VARCHAR FROM vehicle
    UNION ALL SELECT 'employee', employee_id::VARCHAR FROM employee
    UNION ALL SELECT 'passenger', passenger_id::VARCHAR FROM passenger
    UNION ALL SELECT 'address', address_id::VARCHAR FROM address
    UNION ALL SELECT 'maintenance', maintenance_id::VARCHAR FROM maintenance
    UNION ALL SELECT 'payroll', payroll_id::VARCHAR FROM payroll
    UNION ALL SELECT 'trip', trip_id::VARCHAR FROM trip
    UNION ALL SELECT 'ticket', passenger_id || '|' || trip_id FROM ticket
    UNION ALL SELECT 'trip_suggestion', passenger_id || '|' || address_id FROM trip_suggestion
    UNION ALL SELECT 'passenger_signup', passenger_id::VARCHAR FROM passenger_signup
)
SELECT table_name, if(k.key_value IS NULL, 'null', 'duplicate') AS rule,
       coalesce(k.key_value, '') AS key_value, count(*) AS n_rows
FROM keys k GROUP BY table_name, k.key_value
HAVING count(k.key_value) <> 1
