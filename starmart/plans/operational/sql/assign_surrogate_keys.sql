SELECT passenger_id, trip_id, if(recorded_on < DATE '2025-01-01', 1, 2) AS load_run,
       row_number() OVER (ORDER BY load_run, paid_at, passenger_id, trip_id) AS ticket_key
FROM purchase
