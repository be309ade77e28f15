SELECT full_date, employee_id, vehicle_id, expense_type, amount
FROM expense WHERE has_parent
QUALIFY row_number() OVER (
    PARTITION BY full_date, employee_id, vehicle_id ORDER BY recorded_on, priority, source_id) = 1
