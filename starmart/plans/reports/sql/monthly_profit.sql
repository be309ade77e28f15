WITH entry(full_date, kind, amount) AS (
    SELECT paid_at::DATE, 'revenue', amount FROM revenue_fact
    UNION ALL SELECT full_date, expense_type, amount FROM expense_fact
),
monthly AS (
    SELECT date_trunc('month', full_date)::DATE AS month,
           sum(if(kind = 'revenue', amount, 0))::DECIMAL(30, 2) AS revenue,
           sum(if(kind = 'MANUTENCAO', amount, 0))::DECIMAL(30, 2) AS repair_cost,
           sum(if(kind = 'FUNCIONARIO', amount, 0))::DECIMAL(30, 2) AS payroll_cost,
           sum(if(kind = 'revenue', amount, -amount))::DECIMAL(30, 2) AS profit
    FROM entry GROUP BY 1
)
SELECT *, sum(profit) OVER (ORDER BY month)::DECIMAL(30, 2) AS cumulative_profit FROM monthly
