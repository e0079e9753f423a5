WITH periods AS (
    SELECT *, line_type = 'One-Time Service' AS is_one_off,
        if(is_one_off, invoice_date, service_period_start) AS first_day,
        if(is_one_off, invoice_date, service_period_end) AS final_day,
        final_day - first_day + 1 AS period_days
    FROM billed_lines
    WHERE line_type IN ('Recurring SaaS', 'Legacy Subscription', 'One-Time Service') AND period_days > 0
), months AS (
    SELECT *, unnest(generate_series(date_trunc('month', first_day), final_day, INTERVAL 1 MONTH))::date AS month
    FROM periods
), shares AS (
    SELECT *, least(last_day(month), final_day) - greatest(month, first_day) + 1 AS days,
        round(((line_amount_local::decimal(38,4) * 10000)::hugeint * days // period_days)::decimal(30,0) * 0.0001, 2)
            AS share_local,
        round(((line_amount_gbp::decimal(38,4) * 10000)::hugeint * days // period_days)::decimal(30,0) * 0.0001, 2)
            AS share_gbp
    FROM months
), recognised AS (
    SELECT *,
        share_local + if(last_day(month) >= final_day, line_amount_local - sum(share_local) OVER line, 0)
            AS recognised_local,
        share_gbp + if(last_day(month) >= final_day, line_amount_gbp - sum(share_gbp) OVER line, 0) AS recognised_gbp
    FROM shares WINDOW line AS (PARTITION BY invoice_line_id)
)
SELECT invoice_line_id, month, customer_id, currency, revenue_category,
    if(is_one_off, 'Point in Time', 'Daily Pro-Rata Straight Line') AS method,
    if(month <= DATE '2026-06-01', 'Actual', 'Scheduled') AS status, days, recognised_local, recognised_gbp,
    line_amount_gbp - sum(recognised_gbp) OVER (PARTITION BY invoice_line_id ORDER BY month) AS deferred_after_gbp
FROM recognised
