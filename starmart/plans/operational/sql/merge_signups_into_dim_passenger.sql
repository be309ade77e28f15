SELECT * FROM (
    SELECT passenger_id, name, tax_id, signup_id FROM passenger_signup
    WHERE passenger_id IS NOT NULL AND name IS NOT NULL AND tax_id IS NOT NULL
    UNION ALL
    SELECT passenger_id, name, tax_id, NULL FROM passenger
)
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY signup_id NULLS FIRST) = 1
