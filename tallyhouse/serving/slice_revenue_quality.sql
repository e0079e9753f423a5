SELECT month, if(month <= DATE '2026-06-01', 'Actual', 'Scheduled') AS period_status, sum(COLUMNS('_gbp$')),
    (SELECT coalesce(sum(closing_gbp), 0) FROM deferred_revenue_rollforward d WHERE d.month = w.month) AS deferred_gbp,
    count(*) FILTER (is_backlog) AS backlog_count, count(*) FILTER (has_exception) AS exception_count
FROM mart_revenue_waterfall w GROUP BY month
