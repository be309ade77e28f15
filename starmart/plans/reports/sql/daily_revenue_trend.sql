WITH daily AS (
    SELECT state, paid_at::DATE AS full_date, sum(amount) AS amount FROM revenue_fact GROUP BY 1, 2
),
series AS (
    SELECT state, unnest(generate_series((SELECT min(full_date) FROM daily),
                                         (SELECT max(full_date) FROM daily),
                                         INTERVAL 1 DAY))::DATE AS full_date
    FROM (SELECT DISTINCT state FROM daily)
)
SELECT state, full_date, coalesce(amount, 0)::DECIMAL(30, 2) AS revenue,
       sum(revenue) OVER (PARTITION BY state ORDER BY full_date
                          RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(30, 2) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY state, year(full_date)
                          ORDER BY full_date)::DECIMAL(30, 2) AS revenue_ytd
FROM series LEFT JOIN daily USING (state, full_date)
