WITH visit AS (
    SELECT vehicle_id, service_date, count(*) AS n_repairs,
           lag(service_date) OVER (PARTITION BY vehicle_id ORDER BY service_date) AS previous
    FROM maintenance GROUP BY 1, 2
)
SELECT v.vehicle_id, service_date, n_repairs, (service_date - previous)::INT AS days_since_previous,
       count(DISTINCT t.trip_id) AS n_trips, count(k.passenger_id) AS n_tickets
FROM visit v
LEFT JOIN trip t ON t.vehicle_id = v.vehicle_id AND t.starts_at::DATE < service_date
                AND t.starts_at::DATE >= coalesce(previous, DATE '-infinity')
LEFT JOIN purchase k ON k.trip_id = t.trip_id
GROUP BY 1, 2, 3, 4
