WITH ticket_run AS (
    SELECT *, CASE WHEN recorded_on < '2025-10-01' THEN 1 WHEN recorded_on >= '2025-12-01' THEN 2
              ELSE 3 END AS load_run
    FROM sound_ticket
), expense_run AS (
    SELECT *, CASE WHEN recorded_on < '2025-10-01' THEN 1 WHEN recorded_on >= '2025-12-01' THEN 2
              ELSE 3 END AS load_run
    FROM expense WHERE has_parent
), booked(load_run, table_name, day, amount) AS (
    SELECT load_run, 'fact_revenue', paid_at::DATE, amount FROM ticket_run
    QUALIFY row_number() OVER (PARTITION BY passenger_id, paid_at ORDER BY load_run, trip_id) = 1
    UNION ALL
    SELECT load_run, 'fact_expense', full_date, amount FROM expense_run
    QUALIFY row_number() OVER (
        PARTITION BY full_date, employee_id, vehicle_id ORDER BY load_run, priority, source_id) = 1
)
SELECT load_run, table_name, date_trunc('month', day)::DATE AS month, count(*) AS n_added,
       sum(amount)::DECIMAL(30, 2) AS amount_added
FROM booked GROUP BY 1, 2, 3
