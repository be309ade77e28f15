SELECT t.trip_id, e.line_no, e.name AS event_name,
       count(e.line_no) OVER (PARTITION BY t.trip_id) AS n_events
FROM trip t
JOIN address a ON a.address_id = t.destination_id
LEFT JOIN accepted_event e
    ON e.city = a.city AND e.state = a.state AND e.event_date = t.starts_at::DATE
