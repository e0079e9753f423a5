WITH paid AS (
    SELECT department_id, month, sum(debit_gbp) AS payroll,
        sum(debit_gbp) FILTER (component = 'BASE_SALARY') AS salary,
        sum(debit_gbp) FILTER (component = 'EMPLOYER_TAX') AS tax,
        sum(debit_gbp) FILTER (component = 'BENEFITS') AS benefits,
        sum(debit_gbp) FILTER (component = 'BONUS_ACCRUAL') AS bonus
    FROM fct_payroll_expense_lines GROUP BY ALL
), staffed AS (
    SELECT department_id, date_trunc('month', snapshot_date)::date AS month, count(*) AS heads,
        count(*) FILTER (is_ghost) AS ghosts, count(*) FILTER (is_status_mismatch) AS mismatches
    FROM fct_headcount_snapshot GROUP BY ALL
), hiring AS (
    SELECT department_id, start_month AS month, count(*) AS openings, sum(salary_mid_gbp) AS offered
    FROM fct_headcount_plan WHERE is_open GROUP BY ALL
)
SELECT department_id, month, coalesce(payroll, 0) AS payroll_gbp, coalesce(salary, 0) AS base_salary_gbp,
    coalesce(tax, 0) AS employer_tax_gbp, coalesce(benefits, 0) AS benefits_gbp, coalesce(bonus, 0) AS bonus_gbp,
    coalesce(heads, 0) AS headcount, coalesce(ghosts, 0) AS ghost_count, coalesce(mismatches, 0) AS mismatch_count,
    coalesce(openings, 0) AS open_positions, coalesce(offered, 0) AS open_salary_gbp,
    if(heads > 0, payroll_gbp / heads, 0) AS cost_per_head,
    if(sum(payroll) OVER company > 0, payroll_gbp / sum(payroll) OVER company, 0) AS payroll_share,
    if(sum(heads) OVER company > 0, headcount / sum(heads) OVER company, 0) AS headcount_share,
    department_id = 'DEPT_UNKNOWN' OR ghost_count + mismatch_count > 0 OR (payroll_gbp > 0 AND headcount = 0)
        AS has_control_issue
FROM paid FULL JOIN staffed USING (department_id, month) FULL JOIN hiring USING (department_id, month)
WINDOW company AS (PARTITION BY month)
