WITH v AS (
    SELECT min(vehicle_id) AS id FROM vehicle
    WHERE length(rtrim(plate, ' ')) <= 7 GROUP BY rtrim(plate, ' ')
),
e AS (
    SELECT min(employee_id) AS id FROM employee
    WHERE length(rtrim(name, ' ')) <= 100 AND length(rtrim(tax_id, ' ')) <= 11
    GROUP BY rtrim(tax_id, ' ')
),
p AS (
    SELECT min(passenger_id) AS id FROM passenger
    WHERE length(rtrim(name, ' ')) <= 100 AND length(rtrim(tax_id, ' ')) <= 11
    GROUP BY rtrim(tax_id, ' ')
),
a AS (
    SELECT address_id AS id FROM address
    WHERE length(rtrim(postcode, ' ')) <= 8 AND length(rtrim(state, ' ')) <= 2
),
t AS (
    SELECT trip_id AS id FROM trip
    WHERE vehicle_id IN (FROM v) AND origin_id IN (FROM a) AND destination_id IN (FROM a)
      AND driver_id IN (FROM e) AND driver_id IN (SELECT employee_id FROM employee WHERE is_driver)
),
size(table_name, n_rows, n_loaded) AS (
    SELECT 'vehicle', count(*), (SELECT count(*) FROM v) FROM vehicle
    UNION ALL SELECT 'employee', count(*), (SELECT count(*) FROM e) FROM employee
    UNION ALL SELECT 'passenger', count(*), (SELECT count(*) FROM p) FROM passenger
    UNION ALL SELECT 'address', count(*), (SELECT count(*) FROM a) FROM address
    UNION ALL SELECT 'trip', count(*), (SELECT count(*) FROM t) FROM trip
    UNION ALL
    SELECT 'maintenance', count(*), count(*) FILTER (vehicle_id IN (FROM v)) FROM maintenance
    UNION ALL
    SELECT 'payroll', count(*), count(*) FILTER (employee_id IN (FROM e)) FROM payroll
    UNION ALL
    SELECT 'ticket', count(*),
           count(DISTINCT (passenger_id, trip_id))
               FILTER (passenger_id IN (FROM p) AND trip_id IN (FROM t))
    FROM ticket
    UNION ALL
    SELECT 'trip_suggestion', count(*),
           count(*) FILTER (passenger_id IN (FROM p) AND address_id IN (FROM a))
    FROM trip_suggestion
)
SELECT table_name, n_loaded, n_rows - n_loaded AS n_rejected FROM size
