SELECT passenger_id, address_id, trip_id, suggested_at, paid_at
FROM wish JOIN purchase USING (passenger_id) JOIN trip USING (trip_id)
WHERE paid_at BETWEEN suggested_at AND suggested_at + INTERVAL 7 DAYS
  AND address_id = CASE endpoint WHEN 'origem' THEN origin_id WHEN 'destino' THEN destination_id END
