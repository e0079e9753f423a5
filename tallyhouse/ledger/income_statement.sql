WITH lines AS (
    SELECT *, posting_period = month AS is_current, account_class IN ('Revenue', 'Expense') AS is_result,
        if(is_current AND account_class = 'Expense', debit_gbp - credit_gbp, 0) AS expense
    FROM currency_months JOIN posted_lines USING (currency)
)
SELECT month, currency, sum(if(is_current AND account_class = 'Revenue', credit_gbp - debit_gbp, 0)) AS revenue_gbp,
    sum(if(account_code LIKE '5%', expense, 0)) AS cost_of_sales_gbp,
    revenue_gbp - cost_of_sales_gbp AS gross_profit_gbp,
    sum(if(account_code NOT LIKE '5%' AND account_code <> '6800', expense, 0)) AS operating_expense_gbp,
    gross_profit_gbp - operating_expense_gbp AS operating_profit_gbp,
    sum(if(account_code = '6800', expense, 0)) AS other_expense_gbp,
    operating_profit_gbp - other_expense_gbp AS net_income_gbp,
    sum(if(is_current AND is_result, credit_local - debit_local, 0)) AS net_income_local,
    sum(if(posting_period <= month AND is_result, credit_gbp - debit_gbp, 0)) AS accumulated_earnings_gbp
FROM lines GROUP BY month, currency
