WITH pay AS (
    SELECT employee_id, year(pay_date)::INT AS year, count(*) AS n,
           sum(amount::VARCHAR::DECIMAL(20, 2)) AS amount, sum(tax::VARCHAR::DECIMAL(20, 2)) AS tax
    FROM payroll GROUP BY 1, 2
),
driven AS (
    SELECT driver_id AS employee_id, year(starts_at)::INT AS year, count(*) AS n
    FROM trip GROUP BY 1, 2
)
SELECT employee_id, year,
       ['none', 'driver', 'admin', 'both'][1 + is_driver::INT + 2 * is_admin::INT] AS staff_role,
       coalesce(pay.n, 0) AS n_payments, coalesce(amount, 0)::DECIMAL(30, 2) AS total_pay,
       coalesce(tax, 0)::DECIMAL(30, 2) AS total_tax, coalesce(driven.n, 0) AS n_trips
FROM pay FULL JOIN driven USING (employee_id, year) JOIN employee USING (employee_id)
