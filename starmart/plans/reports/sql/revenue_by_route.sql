SELECT origin_city, origin_state, city AS destination_city, state AS destination_state,
       count(*) AS n_tickets, sum(amount)::DECIMAL(30, 2) AS revenue,
       rank() OVER (PARTITION BY origin_state ORDER BY sum(amount) DESC) AS revenue_rank
FROM revenue_fact GROUP BY 1, 2, 3, 4
