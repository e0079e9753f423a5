WITH compared AS (
    SELECT f.* EXCLUDE (basis), if(f.month <= DATE '2026-03-01', 'Actual', 'Forecast') AS period_status,
        coalesce(a.actual_gbp, 0) AS actual_gbp, a.actual_gbp - f.budget_gbp AS actual_vs_budget,
        a.actual_gbp - forecast_gbp AS actual_vs_forecast, forecast_gbp - f.budget_gbp AS forecast_vs_budget,
        if(period_status = 'Actual', actual_vs_budget, forecast_vs_budget) AS judged
    FROM fct_forecast f LEFT JOIN actuals_allocation a USING (budget_line_id)
)
SELECT * EXCLUDE (judged),
    CASE WHEN abs(budget_gbp) >= 0.005 THEN actual_vs_budget / budget_gbp END AS actual_vs_budget_pct,
    CASE WHEN abs(forecast_gbp) >= 0.005 THEN actual_vs_forecast / forecast_gbp END AS actual_vs_forecast_pct,
    CASE WHEN abs(budget_gbp) >= 0.005 THEN forecast_vs_budget / budget_gbp END AS forecast_vs_budget_pct,
    CASE WHEN abs(judged) <= 0.05 THEN 'On Plan'
        WHEN account_class = 'Expense' THEN if(judged > 0, 'Adverse', 'Favourable')
        ELSE if(judged > 0, 'Favourable', 'Adverse') END AS favourability,
    CASE account_class || ' ' || favourability
        WHEN 'Revenue Favourable' THEN 'Revenue Outperformance' WHEN 'Revenue Adverse' THEN 'Revenue Shortfall'
        WHEN 'Expense Favourable' THEN 'Cost Underspend' WHEN 'Expense Adverse' THEN 'Cost Overspend'
        ELSE favourability END AS category
FROM compared
