SELECT *, actual_gbp - budget_gbp AS variance_gbp,
    row_number() OVER (PARTITION BY month ORDER BY abs(variance_gbp) DESC, department_id, account_code) AS position
FROM (
    SELECT month, department_id, account_code, sum(actual_gbp) AS actual_gbp, sum(budget_gbp) AS budget_gbp
    FROM mart_financial_performance WHERE scenario = 'FC_BASE_CASE' AND period_status = 'Actual' GROUP BY ALL)
QUALIFY position <= 12
