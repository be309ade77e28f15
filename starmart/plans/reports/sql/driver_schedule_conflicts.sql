WITH busy AS (
    SELECT *, ends_at + INTERVAL 30 MINUTES AS free_at FROM trip WHERE ends_at > starts_at
)
SELECT a.trip_id AS trip_a, b.trip_id AS trip_b, driver_id,
       (epoch_us(least(a.free_at, b.free_at)) - epoch_us(greatest(a.starts_at, b.starts_at)))
           // 1000000 AS overlap_seconds
FROM busy a JOIN busy b USING (driver_id)
WHERE a.trip_id < b.trip_id AND a.starts_at < b.free_at AND b.starts_at < a.free_at
