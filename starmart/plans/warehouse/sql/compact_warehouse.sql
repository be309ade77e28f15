-- States the fewest files possible, which is what a month of up to four files gets.
WITH booked(table_name, day, turn, amount) AS (
    SELECT 'fact_revenue', paid_at::DATE, date_trunc('month', recorded_on) AS turn, amount
    FROM sound_ticket
    QUALIFY row_number() OVER (PARTITION BY passenger_id, paid_at ORDER BY turn, trip_id) = 1
    UNION ALL
    SELECT 'fact_expense', full_date, date_trunc('month', recorded_on) AS turn, amount
    FROM expense WHERE has_parent
    QUALIFY row_number() OVER (
        PARTITION BY full_date, employee_id, vehicle_id ORDER BY turn, priority, source_id) = 1
)
SELECT table_name, date_trunc('month', day)::DATE AS month, count(DISTINCT turn) AS n_loads,
       count(*) AS n_rows, sum(amount)::DECIMAL(30, 2) AS total_amount,
       ceil(count(*) / 1000000)::BIGINT AS n_files
FROM booked GROUP BY 1, 2
