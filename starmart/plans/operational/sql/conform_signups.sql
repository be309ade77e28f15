WITH judged AS (
    SELECT *, rtrim(translate(tax_id, '.-', ''), ' ') AS bare,
           CASE WHEN passenger_id IS NULL OR name IS NULL OR tax_id IS NULL OR birth_date IS NULL
                    THEN 'missing_value'
                WHEN NOT regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  OR coalesce(try_cast(birth_date AS DATE) < DATE '0001-01-01', true)
                    THEN 'bad_date'
                WHEN length(bare) > 11 OR length(rtrim(name, ' ')) > 100 THEN 'too_long'
           END AS problem
    FROM passenger_signup
)
SELECT signup_id, passenger_id, left(name, 100) AS name, rpad(bare, 11, ' ') AS tax_id,
       try_cast(birth_date AS DATE) AS birth_date, problem
FROM judged WHERE problem IS NULL
UNION ALL
SELECT signup_id, NULL, NULL, NULL, NULL, problem FROM judged WHERE problem IS NOT NULL
