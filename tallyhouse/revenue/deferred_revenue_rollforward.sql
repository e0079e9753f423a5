WITH flows AS (
    SELECT billed_month AS flow_month, currency, revenue_category,
        line_amount_local AS in_local, line_amount_gbp AS in_gbp, 0 AS out_local, 0 AS out_gbp
    FROM billed_lines
    UNION ALL
    SELECT month, currency, revenue_category, 0, 0, recognised_local, recognised_gbp FROM revenue_recognition_schedule
), grid AS (
    SELECT *
    FROM (SELECT unnest(generate_series(min(flow_month), max(flow_month), INTERVAL 1 MONTH))::date AS month FROM flows),
        (SELECT DISTINCT currency FROM billed_lines), (SELECT DISTINCT revenue_category FROM billed_lines)
)
SELECT month, currency, revenue_category, if(month <= DATE '2026-06-01', 'Actual', 'Scheduled') AS period_status,
    sum(if(flow_month < month, in_local - out_local, 0)) AS opening_local,
    sum(if(flow_month = month, in_local, 0)) AS billings_local,
    sum(if(flow_month = month, out_local, 0)) AS recognised_local,
    sum(if(flow_month <= month, in_local - out_local, 0)) AS closing_local,
    sum(if(flow_month < month, in_gbp - out_gbp, 0)) AS opening_gbp,
    sum(if(flow_month = month, in_gbp, 0)) AS billings_gbp,
    sum(if(flow_month = month, out_gbp, 0)) AS recognised_gbp,
    sum(if(flow_month <= month, in_gbp - out_gbp, 0)) AS closing_gbp
FROM grid LEFT JOIN flows USING (currency, revenue_category)
GROUP BY ALL
