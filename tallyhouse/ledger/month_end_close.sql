WITH signed AS (
    SELECT entry_month, left(account_code, 1) AS class, count(*) AS entries,
        sum(if(dc_indicator = 'D', amount_gbp, -amount_gbp)) AS net
    FROM journal_entries GROUP BY ALL
), months AS (
    SELECT unnest(generate_series(min(entry_month), max(entry_month), INTERVAL 1 MONTH))::date AS month FROM signed
)
SELECT month, if(month <= DATE '2026-06-01', 'Actual', 'Scheduled') AS period_status,
    sum(if(entry_month = month, entries, 0))::bigint AS entry_count,
    sum(if(entry_month = month AND class = '4', -net, 0)) AS revenue_gbp,
    sum(if(entry_month = month AND class NOT IN ('1', '2', '3', '4'), net, 0)) AS expense_gbp,
    revenue_gbp - expense_gbp AS net_income_gbp,
    sum(if(class = '1', net, 0)) AS assets_gbp, sum(if(class = '2', -net, 0)) AS liabilities_gbp,
    sum(if(class NOT IN ('1', '2'), -net, 0)) AS equity_gbp, assets_gbp - liabilities_gbp - equity_gbp AS check_gbp
FROM months JOIN signed ON entry_month <= month GROUP BY month
