WITH early_event AS (
    SELECT city, state, event_date AS start_date, min(line_no) AS line_no
    FROM accepted_event WHERE recorded_on < '2025-01-01' GROUP BY 1, 2, 3
), earlier AS (
    SELECT * FROM sound_ticket LEFT JOIN early_event USING (city, state, start_date)
    WHERE recorded_on < '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY passenger_id, paid_at ORDER BY trip_id) = 1
), later AS (
    SELECT * FROM revenue_fact LEFT JOIN first_event USING (city, state, start_date)
)
SELECT passenger_id, paid_at, e.origin_id AS old_origin_id, l.origin_id AS new_origin_id,
       e.destination_id AS old_destination_id, l.destination_id AS new_destination_id,
       e.amount AS old_amount, l.amount AS new_amount,
       e.line_no AS old_line_no, l.line_no AS new_line_no
FROM earlier e JOIN later l USING (passenger_id, paid_at)
WHERE e.origin_id <> l.origin_id OR e.destination_id <> l.destination_id OR e.amount <> l.amount
   OR e.line_no IS DISTINCT FROM l.line_no
