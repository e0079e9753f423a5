WITH lines AS (
    SELECT *, sum(budget_amount_gbp) OVER (PARTITION BY posting_period, account_code) AS pool
    FROM clean_budget_lines
    WHERE budget_version_code = 'AOP_FY2026_BOARD_APPROVED'
        AND posting_period BETWEEN DATE '2026-01-01' AND DATE '2026-03-01'
), booked AS (
    SELECT posting_period, account_code, sum((debit_gbp - credit_gbp) * if(account_class = 'Revenue', -1, 1)) AS amount
    FROM clean_gl_journal_lines WHERE account_class IN ('Revenue', 'Expense') GROUP BY ALL
)
SELECT budget_line_id, posting_period AS month, lines.department_id, lines.account_code,
    if(lines.account_code = '6100', 'ACTUAL_WORKFORCE_SUBLEDGER', 'ACTUAL_FS_ALLOCATED_TO_AOP_GRAIN') AS basis,
    budget_amount_gbp AS budget_gbp,
    coalesce(CASE WHEN lines.account_code = '6100' THEN p.debit_gbp WHEN abs(pool) > 0.005 THEN round((
        (amount * 10000)::hugeint * (budget_amount_gbp::decimal(38,4) * 10000)::hugeint // (pool * 10000)::hugeint
    )::decimal(33,0) * 0.0001, 2) END, 0)::decimal(38,4) AS actual_gbp,
    if(lines.account_code = '6100', p.debit_gbp, amount) IS NOT NULL AS has_source
FROM lines LEFT JOIN booked USING (posting_period, account_code)
LEFT JOIN fct_payroll_expense_lines p ON p.month = posting_period AND p.department_id = lines.department_id
    AND p.currency = lines.currency AND 'PAYROLL_' || component = planning_driver
