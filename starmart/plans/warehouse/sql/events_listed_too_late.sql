WITH earliest AS (
    SELECT * FROM accepted_event
    QUALIFY row_number() OVER (
        PARTITION BY city, state, event_date ORDER BY recorded_on, line_no) = 1
), booked AS (
    SELECT * FROM sound_ticket
    QUALIFY row_number() OVER (PARTITION BY passenger_id, paid_at ORDER BY recorded_on, trip_id) = 1
)
SELECT e.line_no, e.name AS event_name, e.recorded_on AS listed_on, count(*) AS n_tickets,
       sum(f.amount)::DECIMAL(30, 2) AS revenue
FROM booked f
JOIN earliest e ON e.city = f.city AND e.state = f.state AND e.event_date = f.start_date
WHERE f.recorded_on < e.recorded_on
GROUP BY 1, 2, 3
