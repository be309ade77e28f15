WITH booked AS (
    SELECT *, if(recorded_on < DATE '2025-01-01', 1, 2) AS load_run FROM sound_ticket
    QUALIFY row_number() OVER (PARTITION BY passenger_id, paid_at ORDER BY load_run, trip_id) = 1
)
SELECT passenger_id, paid_at, load_run, destination_id, amount,
       (SELECT e.name FROM accepted_event e
        WHERE e.city = b.city AND e.state = b.state AND e.event_date = b.start_date
          AND (b.load_run = 2 OR e.recorded_on < DATE '2025-01-01')
        ORDER BY e.recorded_on >= DATE '2025-01-01', e.line_no LIMIT 1) AS event_name
FROM booked b
