SELECT row_number() OVER (ORDER BY full_date) AS calendar_id, full_date,
       ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
        'Sábado'][dayofweek(full_date) + 1] AS weekday,
       day(full_date)::INT AS day, month(full_date)::INT AS month,
       quarter(full_date)::INT AS quarter, year(full_date)::INT AS year
FROM (SELECT DISTINCT full_date FROM calendar_entry)
