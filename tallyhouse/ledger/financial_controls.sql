WITH variances(control_check, period, currency, variance_gbp) AS (
    SELECT 'GL_JOURNAL_BALANCE_CHECK', 'ALL', 'ALL', coalesce(max(abs(net)), 0)
    FROM (SELECT sum(debit_gbp - credit_gbp) AS net FROM clean_gl_journal_lines
        WHERE journal_id IS NOT NULL GROUP BY journal_id)
    UNION ALL SELECT 'TRIAL_BALANCE_GBP_ZERO_CHECK', strftime(month, '%Y-%m'), 'GBP_CONSOLIDATED', sum(closing_gbp)
    FROM trial_balance GROUP BY month
    UNION ALL SELECT 'TRIAL_BALANCE_LOCAL_ZERO_CHECK', strftime(month, '%Y-%m'), currency, sum(closing_gbp)
    FROM trial_balance GROUP BY month, currency
    UNION ALL SELECT 'BALANCE_SHEET_EQUATION_CHECK', strftime(month, '%Y-%m'), currency, check_gbp FROM balance_sheet
    UNION ALL SELECT 'P_AND_L_NET_INCOME_CHECK', strftime(month, '%Y-%m'), currency,
        sum(CASE WHEN line = 'Net Income' OR section = 'Expense' THEN amount_gbp
            WHEN section = 'Revenue' THEN -amount_gbp END)
    FROM financial_statement_extract GROUP BY month, currency
    UNION ALL SELECT control_check, '2026-06', currency, variance_gbp FROM subledger_tieout
)
SELECT *, if(abs(round(variance_gbp, 2)) <= 0.01, 'PASS', 'FAIL') AS status FROM variances
