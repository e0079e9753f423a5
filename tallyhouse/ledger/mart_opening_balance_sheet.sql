WITH lines AS (
    SELECT account_code, debit_gbp - credit_gbp AS net FROM clean_gl_journal_lines WHERE year(posting_period) <= 2025
)
SELECT DATE '2025-12-31' AS as_of_date,
    coalesce(sum(net) FILTER (account_code IN ('1010', '1020', '1030', '1040')), 0) AS cash_gbp,
    coalesce(sum(net) FILTER (account_code = '1100'), 0) AS receivables_gbp,
    coalesce(sum(net) FILTER (account_code = '1200'), 0) AS prepaids_gbp,
    coalesce(sum(net) FILTER (account_code IN ('1500', '1590')), 0) AS net_equipment_gbp,
    cash_gbp + receivables_gbp + prepaids_gbp + net_equipment_gbp AS total_assets_gbp,
    coalesce(sum(-net) FILTER (account_code IN ('2200', '2300', '2400', '2500')), 0) AS payables_gbp,
    coalesce(sum(-net) FILTER (account_code = '2100'), 0) AS deferred_revenue_gbp,
    coalesce(sum(-net) FILTER (account_code = '2700'), 0) AS debt_gbp,
    payables_gbp + deferred_revenue_gbp + debt_gbp AS total_liabilities_gbp,
    coalesce(sum(-net) FILTER (regexp_matches(account_code, '^[3-6]')), 0) AS total_equity_gbp,
    total_assets_gbp - total_liabilities_gbp - total_equity_gbp AS variance_gbp,
    abs(variance_gbp) < 0.01 AS is_balanced
FROM lines
