WITH service(endpoint, address_id, starts_at) AS (
    SELECT 'origem', origin_id, starts_at FROM trip
    UNION ALL SELECT 'destino', destination_id, starts_at FROM trip
),
judged AS (
    SELECT *, EXISTS (SELECT 1 FROM service s
                      WHERE s.endpoint = w.endpoint AND s.address_id = w.address_id
                        AND s.starts_at BETWEEN w.suggested_at
                                            AND w.suggested_at + INTERVAL 30 DAYS) AS served
    FROM wish w WHERE endpoint IN ('origem', 'destino')
)
SELECT address_id, endpoint, city, state, count(*) AS n_suggestions,
       count(*) FILTER (NOT served) AS n_unserved
FROM judged JOIN address USING (address_id)
GROUP BY 1, 2, 3, 4 HAVING n_unserved > 0
