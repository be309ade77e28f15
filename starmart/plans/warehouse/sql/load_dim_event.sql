SELECT event_id, event_date, name, city, state, category FROM accepted_event
