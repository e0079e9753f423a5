SELECT month, if(month <= DATE '2026-06-01', 'Actual', 'Plan') AS period_type, sum(payroll_gbp) AS payroll_gbp,
    sum(COLUMNS('^(headcount|ghost_count|open_positions)$'))::bigint,
    sum(payroll_gbp) / nullif(sum(headcount), 0) AS cost_per_head,
    round(((sum(open_salary_gbp) * 10000)::hugeint // 12)::decimal(30,0) * 0.0001, 2) AS open_monthly_salary_gbp,
    count(*) FILTER (has_control_issue) AS exception_count
FROM mart_workforce_cost GROUP BY ALL
