WITH trips AS (SELECT vehicle_id, count(*) AS n FROM trip GROUP BY 1),
earned AS (SELECT vehicle_id, sum(amount) AS amount FROM revenue_fact GROUP BY 1),
spent AS (
    SELECT vehicle_id, sum(cost::VARCHAR::DECIMAL(20, 2)) AS cost
    FROM (SELECT vehicle_id, arg_min(cost, maintenance_id) AS cost
          FROM maintenance GROUP BY vehicle_id, service_date)
    GROUP BY 1
)
SELECT vehicle_id, vehicle_type, coalesce(n, 0) AS n_trips,
       coalesce(amount, 0)::DECIMAL(30, 2) AS revenue,
       coalesce(cost, 0)::DECIMAL(30, 2) AS repair_cost,
       (revenue - repair_cost)::DECIMAL(30, 2) AS margin
FROM vehicle
LEFT JOIN trips USING (vehicle_id)
LEFT JOIN earned USING (vehicle_id)
LEFT JOIN spent USING (vehicle_id)
