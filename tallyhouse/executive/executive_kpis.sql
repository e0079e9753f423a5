SELECT month, actual_revenue - actual_expense AS operating_result, budget_revenue - budget_expense AS budget_result,
    forecast_revenue - forecast_expense AS forecast_result, open_exposure_gbp - open_ap_gbp AS net_working_capital,
    open_exposure_gbp + overdue_ap_gbp + payroll_gbp - allocated_gbp AS cash_pressure,
    CASE WHEN actual_revenue > 0 THEN operating_result / actual_revenue END AS operating_margin,
    CASE WHEN beginning_arr > 0 THEN net_retained_arr / beginning_arr END AS nrr,
    CASE WHEN beginning_arr > 0 THEN greatest(0, least(1, gross_retained_arr / beginning_arr)) END AS grr,
    allocated_gbp / nullif(billed_gbp, 0) AS collection_rate, allocated_gbp / nullif(payroll_gbp, 0) AS cash_to_payroll,
    active_arr / nullif(headcount, 0) AS arr_per_head, deferred_gbp / nullif(active_arr, 0) AS deferred_to_arr,
    (month = max(month) FILTER (actual_revenue > 0) OVER ()) IS TRUE AS is_latest_actuals
FROM mart_executive_command_center WHERE scope = 'Company Total'
