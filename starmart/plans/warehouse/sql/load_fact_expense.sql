SELECT full_date, employee_id, vehicle_id, amount, expense_type, description,
       '12:00:00.000000' AS time_of_day
FROM expense_fact
