WITH found AS (
    SELECT 'Budget' AS plan_type, budget_version_code AS version_code, count(*) AS line_rows,
        min(posting_period) AS first_month, max(posting_period) AS last_month, bool_and(is_locked_flag) AS is_locked,
        0 AS basis_count, 0 AS actual_rows
    FROM clean_budget_lines WHERE budget_version_code <> 'UNASSIGNED' GROUP BY budget_version_code
    UNION ALL
    SELECT 'Forecast', scenario, count(*), min(month), max(month), false, count(DISTINCT basis),
        count(*) FILTER (basis <> 'SCENARIO_DRIVER_FORECAST')
    FROM fct_forecast GROUP BY scenario
)
SELECT *, md5(version_code) AS version_hk
FROM (
    SELECT * FROM found
    UNION ALL
    SELECT *, 0, NULL, NULL, false, 0, 0
    FROM (VALUES ('Budget', 'ACTUALS'), ('Budget', 'UNASSIGNED'), ('Forecast', 'ACTUALS'), ('Forecast', 'UNASSIGNED'))
        standing(plan_type, version_code)
    ANTI JOIN found USING (plan_type, version_code))
