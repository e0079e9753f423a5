WITH facts AS (
    SELECT month, recognised_actual_gbp FROM mart_revenue_waterfall
    UNION ALL BY NAME SELECT month, billed_gbp, allocated_gbp, open_exposure_gbp FROM mart_customer_collections
    UNION ALL BY NAME SELECT month, closing_gbp AS deferred_gbp FROM deferred_revenue_rollforward
    UNION ALL BY NAME SELECT month, spend_gbp, paid_gbp, open_ap_gbp FROM mart_ap_working_capital
    UNION ALL BY NAME SELECT month, payroll_gbp, headcount FROM mart_workforce_cost
    UNION ALL BY NAME SELECT month, active_arr FROM mart_arr_movement
    UNION ALL BY NAME SELECT month, net_retained_arr AS retained, beginning_arr AS opened FROM mart_customer_retention
    UNION ALL BY NAME SELECT month, if(account_class = 'Revenue', actual_gbp, 0) AS actual_revenue,
        if(account_class = 'Expense', actual_gbp, 0) AS actual_expense
    FROM mart_financial_performance WHERE scenario = 'FC_BASE_CASE'
), months AS (
    SELECT month, readiness_status, coalesce(sum(COLUMNS('_(revenue|expense|gbp|arr)$')), 0),
        coalesce(sum(headcount), 0)::bigint AS headcount,
        CASE WHEN sum(opened) > 0 THEN sum(retained) / sum(opened) END AS nrr
    FROM model_readiness LEFT JOIN facts USING (month) GROUP BY month, readiness_status
)
SELECT *, if(month <= DATE '2026-06-01', 'Actual', 'Scheduled') AS period_status,
    actual_revenue - actual_expense AS operating_profit_gbp,
    period_status = 'Actual' AND readiness_status <> 'Blocked' AND recognised_actual_gbp > 0 AND billed_gbp > 0
        AND allocated_gbp > 0 AND actual_revenue > 0 AND actual_expense > 0 AS use_as_actuals
FROM months
