WITH aged AS (
    SELECT s.*, invoice_status,
        (open_gbp > 0.05 AND defect_type IN ('TAX_CALCULATION_ERROR', 'PAYMENT_TERM_MISMATCH', 'INVOICE_AFTER_CHURN',
            'DUPLICATE_INVOICE', 'CURRENCY_MISMATCH')) IS TRUE AS is_disputed,
        NOT is_disputed AND open_gbp > 100 AND days_past_due > 90
            AND ('0x' || md5('COLLECTION_ACTION_' || invoice_id)[:8])::bigint % 10000 < 3500 AS is_on_plan
    FROM ar_ageing_snapshots s JOIN clean_billing_invoices USING (invoice_id)
    WHERE snapshot_date = DATE '2026-06-03'
)
SELECT invoice_id, customer_id, open_gbp, days_past_due,
    CASE WHEN invoice_status IN ('Void', 'Voided') THEN 'Voided' WHEN invoice_status = 'Written Off' THEN 'Written Off'
        WHEN bucket IN ('Overpaid', 'Closed') THEN bucket WHEN is_disputed THEN 'Disputed'
        WHEN is_on_plan THEN 'Payment Plan' WHEN days_past_due = 0 THEN 'Not Due'
        WHEN days_past_due > 120 THEN 'Write-Off Candidate' ELSE 'Overdue' END AS collection_status,
    CASE WHEN open_gbp < -0.05 THEN 'NEGATIVE_OPEN_AR'
        WHEN collection_status = 'Write-Off Candidate' AND open_gbp > 100 THEN 'STALE_OVERDUE_INVOICE' END AS finding
FROM aged
