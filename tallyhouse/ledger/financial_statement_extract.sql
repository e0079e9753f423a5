WITH charted AS (
    SELECT DISTINCT account_code, account_class, account_class IN ('Revenue', 'Expense') AS is_result
    FROM posted_lines WHERE account_class IN ('Revenue', 'Expense', 'Asset', 'Liability', 'Equity')
)
SELECT month, currency, account_class AS section, account_code AS line,
    if(is_result, 'Income Statement', 'Balance Sheet') AS statement,
    sum(if(posting_period = month OR (posting_period < month AND NOT is_result),
        (debit_gbp - credit_gbp) * if(account_class IN ('Asset', 'Expense'), 1, -1), 0)) AS amount_gbp
FROM (SELECT * FROM currency_months, charted) LEFT JOIN posted_lines USING (currency, account_code, account_class)
GROUP BY ALL
UNION ALL
SELECT month, currency, 'Calculated', unnest(['Gross Profit', 'Operating Profit', 'Net Income']), 'Income Statement',
    unnest([gross_profit_gbp, operating_profit_gbp, net_income_gbp])
FROM income_statement
UNION ALL
SELECT month, currency, 'Calculated',
    unnest(['Accumulated Earnings', 'Total Assets', 'Total Liabilities', 'Total Equity',
        'Total Liabilities and Equity', 'Balance Sheet Check']), 'Balance Sheet',
    unnest([accumulated_earnings_gbp, assets_gbp, liabilities_gbp, equity_gbp, liabilities_gbp + equity_gbp, check_gbp])
FROM balance_sheet
