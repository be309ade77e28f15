SELECT year(paid_at)::INT AS year, event_id IS NOT NULL AS has_event,
       coalesce(category, '') AS category, count(*) AS n_tickets,
       sum(amount)::DECIMAL(30, 2) AS revenue
FROM revenue_fact LEFT JOIN first_event USING (city, state, start_date)
GROUP BY 1, 2, 3
