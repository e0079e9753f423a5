WITH worded AS (
    SELECT budget_line_id, account_class,
        lower(planning_driver).regexp_replace('(?s)(_cogs|_cost|_spend)?(_percent_of_.*)?$', '').replace('_', ' ') AS words
    FROM clean_budget_lines
), grouped AS (
    SELECT budget_line_id,
        CASE WHEN account_class = 'Revenue' THEN 'Revenue'
            WHEN coalesce(words, '') IN ('', 'revenue') THEN 'Other'
            WHEN words LIKE 'payroll %' THEN 'Payroll'
            ELSE upper(words[1]) || words[2:] END AS driver_group
    FROM worded
)
SELECT scenario, month, driver_group, period_status, count(*) AS line_count,
    count(*) FILTER (favourability = 'Adverse') AS adverse_lines,
    sum((if(period_status = 'Actual', actual_gbp, forecast_gbp) - budget_gbp) * if(account_class = 'Expense', -1, 1))
        AS profit_effect_gbp
FROM mart_financial_performance JOIN grouped USING (budget_line_id)
GROUP BY ALL
