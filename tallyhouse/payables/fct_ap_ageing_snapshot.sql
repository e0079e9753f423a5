WITH payments AS (
    SELECT *, lower(payment_status) = 'cleared' AND payment_date <= DATE '2026-06-03' AS settles
    FROM clean_vendor_payments
)
SELECT vendor_invoice_id, i.vendor_id, i.currency, sum(if(settles, payment_amount_gbp, 0)) AS paid_gbp,
    total_local - sum(if(settles, payment_amount_local, 0)) AS open_local, total_gbp - paid_gbp AS open_gbp,
    DATE '2026-06-03' - due_date AS days_past_due,
    CASE WHEN days_past_due > 90 THEN '91+ Days Overdue' WHEN days_past_due > 60 THEN '61-90 Days Overdue'
        WHEN days_past_due > 30 THEN '31-60 Days Overdue' WHEN days_past_due > 0 THEN '1-30 Days Overdue'
        WHEN days_past_due <= 0 THEN 'Current' ELSE 'Unknown' END AS bucket,
    paid_gbp - coalesce(sum(payment_amount_gbp), 0) AS payment_variance_gbp,
    i.is_defect_flag OR abs(payment_variance_gbp) > 0.01 AS has_exception
FROM clean_vendor_invoices i LEFT JOIN payments USING (vendor_invoice_id)
GROUP BY vendor_invoice_id, i.vendor_id, i.currency, total_local, total_gbp, due_date, i.is_defect_flag
HAVING abs(open_local) > 0.05 OR abs(open_gbp) > 0.05
