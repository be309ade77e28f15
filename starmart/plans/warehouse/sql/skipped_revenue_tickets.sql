SELECT k.passenger_id, k.trip_id, k.paid_at, t.fare,
       CASE WHEN t.trip_id IS NULL THEN 'unknown_trip'
            WHEN t.origin_id NOT IN (SELECT address_id FROM address)
              OR t.destination_id NOT IN (SELECT address_id FROM address) THEN 'unknown_address'
            WHEN k.passenger_id NOT IN (SELECT passenger_id FROM passenger) THEN 'unknown_passenger'
            ELSE 'same_instant'
       END AS reason,
       if(s.trip_id IS NOT NULL, f.trip_id, NULL) AS kept_trip_id
FROM purchase k
LEFT JOIN trip t ON t.trip_id = k.trip_id
LEFT JOIN sound_ticket s ON s.passenger_id = k.passenger_id AND s.trip_id = k.trip_id
LEFT JOIN revenue_fact f ON f.passenger_id = k.passenger_id AND f.paid_at = k.paid_at
WHERE f.trip_id IS DISTINCT FROM k.trip_id
