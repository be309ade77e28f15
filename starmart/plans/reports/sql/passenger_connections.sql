WITH ride AS (SELECT * FROM purchase JOIN trip USING (trip_id)),
change AS (
    SELECT a.origin_id, a.destination_id AS via_id, b.destination_id,
           epoch_us(b.starts_at) - epoch_us(a.ends_at) AS wait_us
    FROM ride a
    JOIN ride b ON b.passenger_id = a.passenger_id AND b.origin_id = a.destination_id
    WHERE b.trip_id <> a.trip_id
      AND b.starts_at BETWEEN a.ends_at AND a.ends_at + INTERVAL 120 MINUTES
    QUALIFY row_number() OVER (
        PARTITION BY a.passenger_id, a.trip_id ORDER BY b.starts_at, b.trip_id) = 1
)
SELECT origin_id, via_id, destination_id, count(*) AS n_connections,
       sum(wait_us) / 1e6 / 60 / count(*) AS avg_wait_minutes
FROM change GROUP BY 1, 2, 3
