SELECT month, department_id, business_unit, period_status, sum(COLUMNS('_gbp$')),
    sum(if(period_status = 'Actual', actual_gbp, forecast_gbp) - budget_gbp) AS variance_gbp
FROM mart_financial_performance JOIN dim_department USING (department_id)
WHERE scenario = 'FC_BASE_CASE' AND account_class = 'Expense' GROUP BY ALL
