WITH marked AS (
    SELECT *, coalesce(paid_at > lag(paid_at) OVER own + INTERVAL 30 MINUTES, true) AS opens
    FROM purchase WINDOW own AS (PARTITION BY passenger_id ORDER BY paid_at)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY passenger_id ORDER BY paid_at) AS session
    FROM marked
)
SELECT passenger_id, min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at,
       count(*) AS n_tickets
FROM numbered GROUP BY passenger_id, session
