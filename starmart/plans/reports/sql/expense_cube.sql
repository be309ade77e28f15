SELECT coalesce(kind, 'ALL') AS expense_type, coalesce(y, 'ALL') AS year,
       coalesce(q, 'ALL') AS quarter, count(*) AS n_expenses,
       sum(amount)::DECIMAL(30, 2) AS total_amount, max(amount) AS max_amount
FROM (
    SELECT expense_type AS kind, year(full_date)::VARCHAR AS y, quarter(full_date)::VARCHAR AS q,
           amount
    FROM expense_fact
)
GROUP BY CUBE (kind, y, q) HAVING count(*) > 0
