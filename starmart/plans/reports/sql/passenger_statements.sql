SELECT passenger_id, trip_id, row_number() OVER own AS position, paid_at, fare,
       (sum(fare) OVER own)::DECIMAL(30, 2) AS running_total,
       lag(paid_at) OVER own AS previous_paid_at
FROM purchase JOIN trip USING (trip_id)
WINDOW own AS (PARTITION BY passenger_id ORDER BY paid_at, trip_id)
