SELECT coalesce(month, quarter, year, 'total') AS period, count(*) AS n_tickets,
       count(DISTINCT passenger_id) AS n_passengers,
       coalesce(sum(amount), 0)::DECIMAL(30, 2) AS revenue
FROM (
    SELECT *, strftime(paid_at, '%Y') AS year, strftime(paid_at, '%Y-%m') AS month,
           strftime(paid_at, '%Y-Q') || quarter(paid_at) AS quarter
    FROM revenue_fact
)
GROUP BY ROLLUP (year, quarter, month)
