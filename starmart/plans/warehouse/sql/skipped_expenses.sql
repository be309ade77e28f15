SELECT e.expense_type, e.source_id, e.amount, 'key_clash' AS reason,
       f.expense_type AS kept_type, f.source_id AS kept_id
FROM expense e JOIN expense_fact f USING (full_date, employee_id, vehicle_id)
WHERE e.expense_type <> f.expense_type OR e.source_id <> f.source_id
UNION ALL
SELECT expense_type, source_id, amount, 'unknown_parent', NULL, NULL
FROM expense WHERE NOT has_parent
