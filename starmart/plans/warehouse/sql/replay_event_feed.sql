SELECT row_number() OVER (ORDER BY load_run, line_no) AS event_id, load_run,
       event_date, name, city, state, category
FROM (SELECT *, if(recorded_on < DATE '2025-01-01', 1, 2) AS load_run FROM accepted_event)
