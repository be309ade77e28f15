SELECT origin_id, destination_id, count(*) AS n_tickets
FROM purchase JOIN trip USING (trip_id)
GROUP BY 1, 2
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
