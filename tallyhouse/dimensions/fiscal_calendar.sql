WITH days AS (
    SELECT unnest(generate_series(DATE '2018-01-01', DATE '2027-12-31', INTERVAL 1 DAY))::date AS date_day
    UNION ALL SELECT NULL
), uses AS (
    SELECT 'ledger' AS source, journal_date AS day FROM clean_gl_journal_lines
    UNION ALL SELECT 'invoice', invoice_date FROM clean_billing_invoices
    UNION ALL SELECT 'payment', payment_date FROM clean_billing_payments
    UNION ALL SELECT 'budget', posting_period FROM clean_budget_lines
)
SELECT coalesce(strftime(date_day, '%Y%m%d')::int, -1) AS date_key, date_day,
    md5(coalesce(date_day::text, 'UNASSIGNED')) AS date_hk,
    coalesce(monthname(date_day), 'Unassigned') AS month_name, coalesce(dayname(date_day), 'Unassigned') AS day_name,
    isodow(date_day) AS day_of_week, date_trunc('week', date_day)::date AS week_start,
    coalesce(isodow(date_day) > 5, false) AS is_weekend,
    coalesce(day(date_day + 1) = 1, false) AS is_month_end,
    coalesce(quarter(date_day + 1) <> quarter(date_day), false) AS is_quarter_end,
    year(date_day) + (month(date_day) >= 4)::int AS fiscal_year, (quarter(date_day) + 2) % 4 + 1 AS fiscal_quarter,
    (month(date_day) + 8) % 12 + 1 AS fiscal_month,
    coalesce(printf('FY%d-M%02d', fiscal_year, fiscal_month), 'Unassigned') AS fiscal_label,
    count(*) FILTER (source = 'ledger') AS ledger_rows, count(*) FILTER (source = 'invoice') AS invoice_rows,
    count(*) FILTER (source = 'payment') AS payment_rows, count(*) FILTER (source = 'budget') AS budget_rows
FROM days LEFT JOIN uses ON date_day IS NOT DISTINCT FROM if(year(day) BETWEEN 2018 AND 2027, day, NULL)
GROUP BY date_day
