WITH fact AS (
    SELECT *, date_trunc('month', min(paid_at) OVER (PARTITION BY passenger_id))::DATE
                  AS cohort_month
    FROM revenue_fact
),
cohort AS (SELECT cohort_month, count(DISTINCT passenger_id) AS size FROM fact GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, paid_at::DATE)::INT AS months_since,
       count(DISTINCT passenger_id) AS n_passengers, sum(amount)::DECIMAL(30, 2) AS revenue,
       n_passengers / max(size) AS retention
FROM fact JOIN cohort USING (cohort_month)
GROUP BY 1, 2
