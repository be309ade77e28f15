WITH child(table_name, column_name, parent, id) AS (
    SELECT 'maintenance', 'vehicle_id', 'vehicle', vehicle_id FROM maintenance
    UNION ALL SELECT 'payroll', 'employee_id', 'employee', employee_id FROM payroll
    UNION ALL SELECT 'trip', 'vehicle_id', 'vehicle', vehicle_id FROM trip
    UNION ALL SELECT 'trip', 'driver_id', 'driver', driver_id FROM trip
    UNION ALL SELECT 'trip', 'origin_id', 'address', origin_id FROM trip
    UNION ALL SELECT 'trip', 'destination_id', 'address', destination_id FROM trip
    UNION ALL SELECT 'ticket', 'passenger_id', 'passenger', passenger_id FROM ticket
    UNION ALL SELECT 'ticket', 'trip_id', 'trip', trip_id FROM ticket
    UNION ALL SELECT 'trip_suggestion', 'address_id', 'address', address_id FROM trip_suggestion
    UNION ALL
    SELECT 'trip_suggestion', 'passenger_id', 'passenger', passenger_id FROM trip_suggestion
),
known(parent, id) AS (
    SELECT 'vehicle', vehicle_id FROM vehicle
    UNION ALL SELECT 'employee', employee_id FROM employee
    UNION ALL SELECT 'driver', employee_id FROM employee WHERE is_driver
    UNION ALL SELECT 'address', address_id FROM address
    UNION ALL SELECT 'passenger', passenger_id FROM passenger
    UNION ALL SELECT 'trip', trip_id FROM trip
)
SELECT table_name, column_name, id AS missing_id, count(*) AS n_rows
FROM child ANTI JOIN known USING (parent, id) GROUP BY 1, 2, 3
