WITH purchase AS (
    SELECT DISTINCT * FROM ticket
),
sound_ticket AS (
    SELECT k.*, t.origin_id, t.destination_id, t.vehicle_id, t.fare AS amount,
           t.starts_at::DATE AS start_date, p.name AS passenger_name,
           o.city AS origin_city, o.state AS origin_state, d.city, d.state
    FROM purchase k
    JOIN passenger p ON p.passenger_id = k.passenger_id
    JOIN trip t ON t.trip_id = k.trip_id
    JOIN address o ON o.address_id = t.origin_id
    JOIN address d ON d.address_id = t.destination_id
),
revenue_fact AS (
    SELECT * FROM sound_ticket
    QUALIFY row_number() OVER (PARTITION BY passenger_id, paid_at ORDER BY trip_id) = 1
),
dated_feed AS (
    SELECT * REPLACE (try_cast(event_date AS DATE) AS event_date)
    FROM event_feed
    WHERE regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(event_date AS DATE) >= DATE '0001-01-01'
),
accepted_event AS (
    SELECT line_no, event_date, event_name AS name, city, state, recorded_on,
           coalesce(nullif(category, ''), 'Não informado') AS category,
           row_number() OVER (ORDER BY line_no) AS event_id
    FROM dated_feed
    WHERE length(event_name) BETWEEN 1 AND 200 AND length(city) BETWEEN 1 AND 100
      AND length(state) BETWEEN 1 AND 2 AND coalesce(length(category), 0) <= 100
),
first_event AS (
    SELECT * EXCLUDE (recorded_on), event_date AS start_date FROM accepted_event
    QUALIFY row_number() OVER (PARTITION BY city, state, event_date ORDER BY line_no) = 1
),
flagged_trip AS (
    SELECT t.trip_id, a.city, a.state, t.starts_at::DATE AS start_date,
           EXISTS (SELECT 1 FROM event_feed f
                   WHERE f.city = a.city AND f.state = a.state
                     AND f.event_date = strftime(t.starts_at, '%Y-%m-%d')) AS has_event
    FROM trip t LEFT JOIN address a ON a.address_id = t.destination_id
),
expense AS (
    SELECT 'MANUTENCAO' AS expense_type, 1 AS priority, maintenance_id AS source_id,
           service_date AS full_date,
           (SELECT employee_id FROM employee ORDER BY NOT is_admin, 1 LIMIT 1) AS employee_id,
           vehicle_id, cost::VARCHAR::DECIMAL(20, 2) AS amount, description, recorded_on,
           vehicle_id IN (SELECT vehicle_id FROM vehicle) AS has_parent
    FROM maintenance
    UNION ALL
    SELECT 'FUNCIONARIO', 2, payroll_id, pay_date, employee_id,
           (SELECT min(vehicle_id) FROM vehicle), amount::VARCHAR::DECIMAL(20, 2),
           'Pagamento funcionário', recorded_on,
           employee_id IN (SELECT employee_id FROM employee)
    FROM payroll
),
expense_fact AS (
    SELECT * FROM expense WHERE has_parent
    QUALIFY row_number() OVER (
        PARTITION BY full_date, employee_id, vehicle_id ORDER BY priority, source_id) = 1
),
calendar_entry AS (
    SELECT service_date AS full_date, recorded_on FROM maintenance
    UNION SELECT pay_date, recorded_on FROM payroll
    UNION SELECT paid_at::DATE, recorded_on FROM ticket
    UNION SELECT starts_at::DATE, NULL FROM trip
),
warehouse_size(table_name, n_rows, total_amount) AS (
    SELECT 'fact_revenue', count(*), coalesce(sum(amount), 0) FROM revenue_fact
    UNION ALL SELECT 'fact_expense', count(*), coalesce(sum(amount), 0) FROM expense_fact
    UNION ALL SELECT 'dim_calendar', count(DISTINCT full_date), NULL FROM calendar_entry
    UNION ALL SELECT 'dim_employee', count(*), NULL FROM employee
    UNION ALL SELECT 'dim_vehicle', count(*), NULL FROM vehicle
    UNION ALL SELECT 'dim_passenger', count(*), NULL FROM passenger
    UNION ALL SELECT 'dim_location', count(*), NULL FROM address
    UNION ALL SELECT 'dim_event', count(*), NULL FROM accepted_event
    UNION ALL SELECT 'dim_payment_method', 5, NULL
),
identifier(table_name, column_name, row_id, value) AS (
    SELECT 'vehicle', 'plate', vehicle_id, plate FROM vehicle
    UNION ALL SELECT 'employee', 'tax_id', employee_id, tax_id FROM employee
    UNION ALL SELECT 'passenger', 'tax_id', passenger_id, tax_id FROM passenger
    UNION ALL SELECT 'passenger_signup', 'tax_id', signup_id, tax_id FROM passenger_signup
),
wish AS (
    SELECT * REPLACE (lower(trim(endpoint, ' ')) AS endpoint) FROM trip_suggestion
)
