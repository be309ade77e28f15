SELECT passenger_id, paid_at, origin_id, destination_id, amount, name AS event_name
FROM sound_ticket LEFT JOIN first_event USING (city, state, start_date)
QUALIFY row_number() OVER (PARTITION BY passenger_id, paid_at ORDER BY recorded_on, trip_id) = 1
