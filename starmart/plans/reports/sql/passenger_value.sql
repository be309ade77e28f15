WITH favourite AS (
    SELECT passenger_id, destination_id AS top_destination_id FROM revenue_fact GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY count(*) DESC, destination_id) = 1
)
SELECT passenger_id, count(amount) AS n_tickets,
       coalesce(sum(amount), 0)::DECIMAL(30, 2) AS revenue, max(paid_at) AS last_paid_at,
       top_destination_id, rank() OVER (ORDER BY coalesce(sum(amount), 0) DESC) AS revenue_rank
FROM passenger LEFT JOIN revenue_fact USING (passenger_id) LEFT JOIN favourite USING (passenger_id)
GROUP BY passenger_id, top_destination_id
