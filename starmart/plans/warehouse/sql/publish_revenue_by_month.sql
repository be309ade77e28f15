SELECT passenger_id, paid_at, date_trunc('month', paid_at)::DATE AS month, passenger_name,
       origin_city, origin_state, city AS destination_city, state AS destination_state, amount
FROM revenue_fact
