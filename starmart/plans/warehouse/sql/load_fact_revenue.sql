SELECT paid_at::DATE AS full_date, passenger_id, strftime(paid_at, '%H:%M:%S.%f') AS time_of_day,
       1::BIGINT AS payment_method_id, origin_id, destination_id, amount, event_id
FROM revenue_fact LEFT JOIN first_event USING (city, state, start_date)
