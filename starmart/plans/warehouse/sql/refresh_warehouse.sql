SELECT table_name,
       CASE table_name
           WHEN 'dim_calendar' THEN (SELECT count(DISTINCT full_date) FROM calendar_entry
                                     WHERE coalesce(recorded_on < DATE '2025-01-01', true))
           WHEN 'dim_event' THEN (SELECT count(*) FROM accepted_event
                                  WHERE recorded_on < DATE '2025-01-01')
           WHEN 'fact_revenue' THEN (SELECT count(DISTINCT (passenger_id, paid_at))
                                     FROM sound_ticket WHERE recorded_on < DATE '2025-01-01')
           WHEN 'fact_expense' THEN (SELECT count(DISTINCT (full_date, employee_id, vehicle_id))
                                     FROM expense
                                     WHERE has_parent AND recorded_on < DATE '2025-01-01')
           ELSE n_rows
       END AS rows_first,
       n_rows AS rows_second
FROM warehouse_size
