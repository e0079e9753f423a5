WITH rated AS (
    SELECT s.*, unnest(['BASE_SALARY', 'EMPLOYER_TAX', 'BENEFITS', 'BONUS_ACCRUAL']) AS component,
        unnest([
            1.0000,
            CASE s.region_id WHEN 'US' THEN 0.0765 WHEN 'NA' THEN 0.0765 WHEN 'DE' THEN 0.195 WHEN 'SG' THEN 0.17
                ELSE 0.138 END,
            CASE s.region_id WHEN 'US' THEN 0.12 WHEN 'NA' THEN 0.12 WHEN 'DE' THEN 0.10 WHEN 'SG' THEN 0.07
                ELSE 0.08 END,
            CASE seniority_level WHEN 'Executive' THEN 0.20 WHEN 'Director' THEN 0.15 WHEN 'Manager' THEN 0.10
                WHEN 'Senior' THEN 0.07 WHEN 'Mid' THEN 0.05 WHEN 'Junior' THEN 0.03 ELSE 0.04 END
        ]) AS rate
    FROM fct_headcount_snapshot s JOIN clean_hr_employees USING (employee_id)
)
SELECT employee_id, date_trunc('month', snapshot_date)::date AS month, component, department_id,
    currency_code AS currency, rate, round(monthly_salary_local * rate, 2) AS amount_local,
    round(monthly_salary_gbp * rate, 2) AS amount_gbp
FROM rated
