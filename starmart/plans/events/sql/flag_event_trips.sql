SELECT trip_id, city, state, start_date, has_event FROM flagged_trip
