WITH entry(source_table, day, recorded_on) AS (
    SELECT 'ticket', paid_at::DATE, recorded_on FROM purchase
    UNION ALL SELECT 'maintenance', service_date, recorded_on FROM maintenance
    UNION ALL SELECT 'payroll', pay_date, recorded_on FROM payroll
)
SELECT source_table, date_trunc('month', day)::DATE AS month, count(*) AS n_rows,
       count(*) FILTER (date_diff('month', day, recorded_on) > 0) AS n_after_month_end,
       max(recorded_on - day)::INT AS max_days_late, max(recorded_on) AS last_recorded_on
FROM entry GROUP BY 1, 2
