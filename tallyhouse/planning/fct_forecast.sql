WITH lines AS (
    SELECT *, ['FC_BASE_CASE', 'FC_UPSIDE_CASE', 'FC_DOWNSIDE_CASE'][n] AS scenario,
        [1, 1.25, 0.5][n] AS r, [0.85, 1.1, 0.8][n] AS p,
        CASE WHEN account_code IN ('4100', '4110') THEN [r, 1]
            WHEN account_code = '6100' OR starts_with(planning_driver, 'PAYROLL_') THEN [p, 1]
            WHEN planning_driver = 'MARKETING_SPEND_PERCENT_OF_REVENUE' THEN [r * [0.9, 1.2, 0.6][n], 1]
            WHEN planning_driver = 'HOSTING_COGS_PERCENT_OF_REVENUE' THEN [r * [110, 125, 130][n], 145]
            WHEN planning_driver = 'PRODUCT_CLOUD_COGS_PERCENT_OF_REVENUE' THEN [r * [35, 40, 40][n], 45]
            WHEN planning_driver = 'CUSTOMER_SUPPORT_COGS_PERCENT_OF_REVENUE' THEN [r * [0.95, 1.1, 0.8][n], 1]
            WHEN contains(planning_driver, 'PERCENT_OF_PAYROLL') THEN [p * [0.9, 1.08, 0.82][n], 1]
            ELSE [1, 1] END AS fraction
    FROM (SELECT *, unnest([1, 2, 3]) AS n FROM clean_budget_lines)
    WHERE budget_version_code = 'AOP_FY2026_BOARD_APPROVED' AND year(posting_period) = 2026
)
SELECT scenario, budget_line_id, posting_period AS month, lines.department_id, lines.account_code, account_class,
    coalesce(basis, 'SCENARIO_DRIVER_FORECAST') AS basis, budget_amount_gbp AS budget_gbp,
    CASE WHEN has_source THEN actual_gbp WHEN NOT has_source THEN budget_amount_gbp
        ELSE round(((budget_amount_gbp::decimal(38,4) * fraction[1] * 100000000)::hugeint // fraction[2]::hugeint
            )::decimal(29,0) * 0.00000001, 2)::decimal(38,4) END AS forecast_gbp
FROM lines LEFT JOIN actuals_allocation USING (budget_line_id)
