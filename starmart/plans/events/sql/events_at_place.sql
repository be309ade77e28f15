SELECT line_no, event_date, event_name, city, state, category
FROM event_feed
JOIN (
    SELECT event_date::VARCHAR AS event_date, state, city FROM dated_feed
    WHERE city <> '' AND state <> '' GROUP BY 1, 2, 3 ORDER BY count(*) DESC, 1, 2, 3 LIMIT 1
) USING (event_date, state, city)
