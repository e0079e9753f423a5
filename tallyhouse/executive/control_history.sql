WITH observations(month, control_key, exceptions) AS (
    SELECT month, 'financial_performance_defects', is_defect_flag::int
    FROM mart_financial_performance JOIN clean_budget_lines USING (budget_line_id) WHERE scenario = 'FC_BASE_CASE'
    UNION ALL SELECT month, 'o2c_over_applied_cash', (over_applied_gbp > 0)::int FROM mart_customer_collections
    UNION ALL SELECT month, 'o2c_collection_defects', defective_count FROM mart_customer_collections
    UNION ALL SELECT month, 'revenue_governance_exceptions', has_exception::int FROM mart_revenue_waterfall
    UNION ALL SELECT month, 'deferred_revenue_control_exceptions', has_exception::int FROM mart_deferred_revenue_control
    UNION ALL SELECT month, 'ap_control_exceptions', has_exception::int FROM mart_ap_working_capital
    UNION ALL SELECT month, 'workforce_control_issues', has_control_issue::int FROM mart_workforce_cost
    UNION ALL SELECT month, 'saas_arr_control_issues', has_control_issue::int FROM mart_arr_movement
    UNION ALL SELECT month, 'saas_retention_control_issues', has_control_issue::int FROM mart_customer_retention
)
SELECT month, control_key, sum(exceptions)::bigint AS exception_count FROM observations GROUP BY ALL
