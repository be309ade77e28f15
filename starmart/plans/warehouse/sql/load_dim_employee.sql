SELECT employee_id, name, tax_id FROM employee
