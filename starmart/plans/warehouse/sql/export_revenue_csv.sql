SELECT paid_at::DATE::VARCHAR AS full_date, passenger_id::VARCHAR AS passenger_id,
       paid_at::TIME::VARCHAR AS time_of_day, origin_id::VARCHAR AS origin_id,
       destination_id::VARCHAR AS destination_id, amount::VARCHAR AS amount
FROM revenue_fact
