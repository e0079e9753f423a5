WITH members AS (
    SELECT 'Company Total' AS scope, 'ALL' AS member
    UNION SELECT 'Region Total', region_id FROM mart_customer_retention WHERE year(month) = 2026
    UNION SELECT 'Business Unit Total',
        unnest(['SALES_MARKETING', 'PRODUCT_ENGINEERING', 'CUSTOMER_SUCCESS', 'G_AND_A', 'UNKNOWN'])
), grid AS (
    SELECT *, unnest(generate_series(DATE '2026-01-01', DATE '2026-12-01', INTERVAL 1 MONTH))::date AS month
    FROM members
), facts AS (
    SELECT month, business_unit, actual_gbp AS actual_revenue, budget_gbp AS budget_revenue, forecast_gbp
        AS forecast_revenue
    FROM mart_financial_performance JOIN dim_department USING (department_id)
    WHERE scenario = 'FC_BASE_CASE' AND account_class = 'Revenue'
    UNION ALL BY NAME
    SELECT month, business_unit, actual_gbp AS actual_expense, budget_gbp AS budget_expense, forecast_gbp
        AS forecast_expense
    FROM mart_financial_performance JOIN dim_department USING (department_id)
    WHERE scenario = 'FC_BASE_CASE' AND account_class = 'Expense'
    UNION ALL BY NAME
    SELECT month, business_unit, payroll_gbp, headcount FROM mart_workforce_cost JOIN dim_department
    USING (department_id)
    UNION ALL BY NAME SELECT month, region_id, billed_gbp, allocated_gbp, open_exposure_gbp
    FROM mart_customer_collections
    UNION ALL BY NAME SELECT month, region_id, recognised_actual_gbp FROM mart_revenue_waterfall
    UNION ALL BY NAME SELECT month, region_id, net_arr, ending_arr FROM mart_arr_movement
    UNION ALL BY NAME
    SELECT month, region_id, beginning_arr, active_arr, gross_retained_arr, net_retained_arr
    FROM mart_customer_retention
    UNION ALL BY NAME SELECT month, closing_gbp AS deferred_gbp FROM deferred_revenue_rollforward
    UNION ALL BY NAME SELECT month, open_ap_gbp, overdue_ap_gbp FROM mart_ap_working_capital
)
SELECT grid.month, scope, member, coalesce(sum(COLUMNS('_(revenue|expense|gbp|arr)$')), 0),
    coalesce(sum(headcount), 0)::bigint AS headcount
FROM grid LEFT JOIN facts ON facts.month = grid.month
    AND member = CASE scope WHEN 'Region Total' THEN region_id WHEN 'Business Unit Total' THEN business_unit
        ELSE 'ALL' END
GROUP BY grid.month, scope, member
