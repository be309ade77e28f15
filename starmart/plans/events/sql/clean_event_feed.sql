SELECT row_number() OVER (
           ORDER BY event_date DESC, event_name DESC, city DESC, state DESC, category DESC
       ) AS position, *
FROM (
    SELECT DISTINCT coalesce(event_date, '') AS event_date, event_name, city, state,
                    coalesce(category, '') AS category
    FROM event_feed WHERE event_name <> '' AND city <> '' AND state <> ''
)
