WITH amounts(kind, currency, booked, held) AS (
    SELECT 'AR', currency, debit_gbp - credit_gbp, 0 FROM posted_lines
    WHERE account_code = '1100' AND posting_period <= DATE '2026-06-01'
    UNION ALL SELECT if(account_code = '2300', 'AP', 'DEFERRED_REVENUE'), currency, credit_gbp - debit_gbp, 0
    FROM posted_lines WHERE account_code IN ('2300', '2100') AND posting_period <= DATE '2026-06-01'
    UNION ALL SELECT 'AR', currency, 0, total_gbp FROM clean_billing_invoices
    UNION ALL SELECT 'AR', currency, 0, -allocated_amount_gbp FROM clean_payment_allocations
    UNION ALL SELECT 'AP', currency, 0, total_gbp FROM clean_vendor_invoices
    UNION ALL SELECT 'AP', currency, 0, -payment_amount_gbp FROM clean_vendor_payments
    UNION ALL SELECT 'DEFERRED_REVENUE', currency, 0, closing_gbp FROM deferred_revenue_rollforward
    WHERE month = DATE '2026-06-01'
)
SELECT kind || '_CONTROL_TIE_OUT_CHECK' AS control_check, currency, sum(booked) AS ledger_gbp,
    sum(held) AS subledger_gbp, ledger_gbp - subledger_gbp AS variance_gbp,
    if(abs(round(variance_gbp, 2)) <= 0.01, 'PASS', 'FAIL') AS status
FROM amounts GROUP BY kind, currency
