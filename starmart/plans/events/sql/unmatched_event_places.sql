WITH listed AS (
    SELECT city, state, count(*) AS n_rows FROM event_feed ANTI JOIN address USING (city, state)
    WHERE city <> '' AND state <> '' GROUP BY city, state
),
spelling AS (SELECT city, state, count(*) AS n FROM address GROUP BY city, state)
SELECT l.city, l.state, l.n_rows, s.city AS suggested_city, s.state AS suggested_state
FROM listed l
LEFT JOIN spelling s
    ON trim(lower(strip_accents(l.city)), ' ') = trim(lower(strip_accents(s.city)), ' ')
   AND trim(lower(strip_accents(l.state)), ' ') = trim(lower(strip_accents(s.state)), ' ')
QUALIFY row_number() OVER (PARTITION BY l.city, l.state ORDER BY s.n DESC, s.city, s.state) = 1
