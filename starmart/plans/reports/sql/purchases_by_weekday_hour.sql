SELECT d::INT AS day_of_week, h::INT AS hour, count(amount) AS n_tickets,
       coalesce(sum(amount), 0)::DECIMAL(30, 2) AS revenue,
       count(amount) / nullif((SELECT count(*) FROM revenue_fact), 0) AS ticket_share
FROM (SELECT range // 24 AS d, range % 24 AS h FROM range(168))
LEFT JOIN revenue_fact ON dayofweek(paid_at) = d AND hour(paid_at) = h
GROUP BY 1, 2
