SELECT f.passenger_id, f.paid_at, p.name, p.tax_id, a.postcode, f.amount, e.name AS event_name
FROM revenue_fact f
LEFT JOIN first_event e USING (city, state, start_date)
JOIN passenger p ON p.passenger_id = f.passenger_id
JOIN address a ON a.address_id = f.destination_id
