WITH entry(source_table, full_date, amount, loaded) AS (
    SELECT 'ticket', k.paid_at::DATE, coalesce(t.fare, 0), f.amount
    FROM purchase k LEFT JOIN trip t USING (trip_id)
    LEFT JOIN revenue_fact f ON f.passenger_id = k.passenger_id AND f.trip_id = k.trip_id
    UNION ALL
    SELECT if(priority = 1, 'maintenance', 'payroll'), e.full_date, e.amount, f.amount
    FROM expense e LEFT JOIN expense_fact f USING (priority, source_id)
)
SELECT source_table, date_trunc('month', full_date)::DATE AS month,
       count(*) AS source_rows, sum(amount)::DECIMAL(30, 2) AS source_amount,
       count(loaded) AS loaded_rows, coalesce(sum(loaded), 0)::DECIMAL(30, 2) AS loaded_amount,
       sum(amount - coalesce(loaded, 0))::DECIMAL(30, 2) AS lost_amount
FROM entry GROUP BY 1, 2
