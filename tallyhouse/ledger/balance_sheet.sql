WITH lines AS (
    SELECT *, if(posting_period <= month, account_class, NULL) AS class
    FROM currency_months JOIN posted_lines USING (currency)
)
SELECT month, currency, sum(if(class = 'Asset', debit_gbp - credit_gbp, 0)) AS assets_gbp,
    sum(if(class = 'Liability', credit_gbp - debit_gbp, 0)) AS liabilities_gbp,
    sum(if(class IN ('Revenue', 'Expense'), credit_gbp - debit_gbp, 0)) AS accumulated_earnings_gbp,
    sum(if(class = 'Equity', credit_gbp - debit_gbp, 0)) + accumulated_earnings_gbp AS equity_gbp,
    assets_gbp - liabilities_gbp - equity_gbp AS check_gbp,
    sum(if(class = 'Asset', debit_local - credit_local, 0))
        - sum(if(class IN ('Liability', 'Equity', 'Revenue', 'Expense'), credit_local - debit_local, 0)) AS check_local
FROM lines GROUP BY month, currency
