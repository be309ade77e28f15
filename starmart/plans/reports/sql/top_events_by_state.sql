SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY sum(amount) DESC, line_no)::INT AS position,
       line_no, name AS event_name, city, event_date, count(*) AS n_tickets,
       sum(amount)::DECIMAL(30, 2) AS revenue
FROM revenue_fact JOIN first_event USING (city, state, start_date)
GROUP BY state, line_no, name, city, event_date
QUALIFY position <= 10
