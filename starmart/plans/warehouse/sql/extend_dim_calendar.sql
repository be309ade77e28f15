WITH dates AS (
    SELECT full_date,
           min(if(coalesce(recorded_on, full_date) < DATE '2025-01-01', 1, 2)) AS load_run
    FROM calendar_entry GROUP BY full_date
)
SELECT full_date, load_run, row_number() OVER (ORDER BY load_run, full_date) AS calendar_id,
       if(load_run = 1, calendar_id, NULL) AS id_after_first
FROM dates
