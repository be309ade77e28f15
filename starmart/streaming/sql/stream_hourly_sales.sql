SELECT date_trunc('hour', paid_at) AS hour_start, state, count(*) AS n_tickets,
       sum(fare)::DECIMAL(30, 2) AS takings
FROM purchase JOIN trip USING (trip_id) JOIN address ON address_id = destination_id
GROUP BY 1, 2
