SELECT full_date, employee_id, vehicle_id, if(recorded_on < DATE '2025-01-01', 1, 2) AS load_run,
       expense_type, amount
FROM expense WHERE has_parent
QUALIFY row_number() OVER (
    PARTITION BY full_date, employee_id, vehicle_id ORDER BY load_run, priority, source_id) = 1
