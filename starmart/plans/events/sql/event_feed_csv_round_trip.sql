SELECT event_date, nullif(event_name, '') AS event_name, nullif(city, '') AS city,
       nullif(state, '') AS state, nullif(category, '') AS category
FROM dated_feed
