SELECT employee_id, last_day(month) AS snapshot_date, department_id, region_id, currency_code,
    round(((base_salary_local::decimal(38,4) * 10000)::hugeint // 12)::decimal(30,0) * 0.0001, 2)
        AS monthly_salary_local,
    round(((base_salary_gbp::decimal(38,4) * 10000)::hugeint // 12)::decimal(30,0) * 0.0001, 2) AS monthly_salary_gbp,
    (termination_date <= snapshot_date) IS TRUE AS is_ghost,
    (lower(employment_status) = 'terminated') IS TRUE AS is_status_mismatch
FROM clean_hr_employees
JOIN generate_series(DATE '2022-01-01', DATE '2026-12-01',
        INTERVAL 1 MONTH) months(month) ON hire_date <= last_day(month)
WHERE active_flag OR NOT is_ghost
