WITH scenarios AS (
    SELECT sum(if(account_class = 'Revenue' AND month < DATE '2026-04-01', COLUMNS('^(forecast|actual)_gbp$'), 0)),
        (SELECT coalesce(sum(credit_gbp - debit_gbp), 0) FROM clean_gl_journal_lines
            WHERE account_class = 'Revenue' AND posting_period BETWEEN DATE '2026-01-01' AND DATE '2026-03-01')
                AS booked
    FROM mart_financial_performance GROUP BY scenario
), counts(check_name, failures) AS (
    SELECT 'journal_balance', count(*) FROM (
        SELECT 1 FROM clean_gl_journal_lines WHERE journal_id IS NOT NULL GROUP BY journal_id
        HAVING abs(sum(debit_gbp - credit_gbp)) > 0.05 OR abs(sum(debit_local - credit_local)) > 0.05)
    UNION ALL SELECT 'trial_balance_zero', count(*)
    FROM (SELECT 1 FROM trial_balance GROUP BY month HAVING abs(sum(closing_gbp)) > 0.05)
    UNION ALL SELECT 'balance_sheet', count(*) FROM balance_sheet WHERE abs(check_gbp) > 0.05
    UNION ALL SELECT 'findings', count(DISTINCT control_check)
    FROM financial_controls ANTI JOIN control_findings_register USING (control_check) WHERE status = 'FAIL'
    UNION ALL SELECT 'payroll', count(*) FROM (
        SELECT 1 FROM fct_payroll_expense_lines JOIN fct_employee_compensation
        USING (month, department_id, currency, component)
        GROUP BY month, department_id, currency, component, debit_gbp HAVING abs(debit_gbp - sum(amount_gbp)) > 1)
    UNION ALL SELECT 'budget_targets', count(*)
    FROM (VALUES ('AOP_FY2025_ORIGINAL', 72000000), ('AOP_FY2026_BOARD_APPROVED', 96000000)) targets(code, target)
    WHERE abs(target - (SELECT coalesce(sum(budget_amount_gbp), 0) FROM clean_budget_lines
        WHERE budget_version_code = code AND account_class = 'Revenue')) > 1
    UNION ALL SELECT 'forecast_revenue', count(*) FROM scenarios WHERE abs(forecast_gbp - booked) > 1
    UNION ALL SELECT 'variance_revenue', count(*) FROM scenarios WHERE abs(actual_gbp - booked) > 1
    UNION ALL SELECT 'variance_grain', count(*) - count(DISTINCT (scenario, budget_line_id))
    FROM mart_financial_performance
    UNION ALL SELECT 'future_actuals', count(*) FROM mart_financial_performance
    WHERE period_status = 'Forecast' AND actual_gbp <> 0
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM counts
