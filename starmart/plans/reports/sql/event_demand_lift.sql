SELECT city, state,
       count(DISTINCT trip_id) FILTER (has_event) AS event_trips,
       count(DISTINCT trip_id) FILTER (NOT has_event) AS other_trips,
       count(passenger_id) FILTER (has_event) AS event_tickets,
       count(passenger_id) FILTER (NOT has_event) AS other_tickets,
       (event_tickets / nullif(event_trips, 0)) / (nullif(other_tickets, 0) / other_trips) AS lift
FROM flagged_trip LEFT JOIN purchase USING (trip_id)
WHERE city IS NOT NULL
GROUP BY city, state
