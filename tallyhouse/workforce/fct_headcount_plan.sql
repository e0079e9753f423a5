WITH positions AS (
    SELECT *, hire_date > DATE '2026-06-03' AS is_open,
        EXISTS (SELECT 1 FROM clean_hr_employees leaver
            WHERE leaver.department_id = e.department_id AND leaver.seniority_level = e.seniority_level
                AND leaver.termination_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-03') AS follows_leaver
    FROM clean_hr_employees e
    WHERE is_open OR employee_id IN (SELECT employee_id
    FROM fct_headcount_snapshot WHERE snapshot_date = DATE '2026-12-31')
)
SELECT if(is_open, 'POS-OPEN-', 'POS-ACTIVE-') || employee_id AS position_id,
    if(is_open, NULL, employee_id) AS employee_id, department_id,
    if(is_open, if(follows_leaver, 'BACKFILL', 'OPEN_BUDGETED'), 'ACTIVE') AS plan_status, is_open,
    if(is_open, date_trunc('month', hire_date)::date, DATE '2026-12-01') AS start_month,
    round(base_salary_local::decimal(38,4) * 0.9, 2) AS salary_low_local, base_salary_local AS salary_mid_local,
    round(base_salary_local::decimal(38,4) * 1.1, 2) AS salary_high_local, base_salary_gbp AS salary_mid_gbp
FROM positions
