WITH salaries AS (
    SELECT month, department_id, account_code, currency, component, round(debit_gbp * 1.055, 2) AS budget_gbp
    FROM fct_payroll_expense_lines WHERE year(month) = 2026
), revenue AS (
    SELECT make_date(2026, n::int, 1) AS month, 96000 * [65, 66, 71, 78, 80, 105, 78, 79, 83, 86, 89, 120][n] AS amount
    FROM generate_series(1, 12) months(n)
)
SELECT * FROM salaries
UNION ALL
SELECT month, unnest(['DEPT_SALES', 'DEPT_SALES', 'DEPT_ENG', 'DEPT_PRODUCT', 'DEPT_CS', 'DEPT_MARKETING']),
    unnest(['4100', '4110', '5100', '5100', '5200', '6200']), 'GBP', 'NONE',
    round(amount * unnest([0.92, 0.08, 0.145, 0.045, 0.035, 0.175]), 2)
FROM revenue
UNION ALL
SELECT month, department_id, unnest(['6300', '6400', '6500', '6900', '6600']), 'GBP', 'NONE',
    round(amount * unnest([0.08, 0.045, 0.03, 0.018, if(starts_with(department_id, 'DEPT_SALES'), 0.025, 0.01)]), 2)
FROM (SELECT month, department_id, sum(budget_gbp) AS amount FROM salaries GROUP BY ALL) WHERE amount > 0
