SELECT passenger_id, trip_id, paid_at, recorded_on FROM purchase
