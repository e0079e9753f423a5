SELECT vendor_payment_id, vendor_invoice_id, p.vendor_id, payment_date, payment_amount_gbp,
    coalesce(total_gbp, 0) AS invoice_total_gbp,
    if(vendor_invoice_id IS NULL, 0, sum(payment_amount_gbp) OVER (PARTITION BY vendor_invoice_id)) AS invoice_paid_gbp,
    payment_date - invoice_date AS cycle_days, i.vendor_invoice_id IS NULL AS is_orphan,
    invoice_paid_gbp > invoice_total_gbp + 0.01 AS is_overpaid,
    p.is_defect_flag OR i.is_defect_flag IS TRUE OR is_orphan OR is_overpaid OR payment_amount_gbp <= 0 AS has_exception
FROM clean_vendor_payments p LEFT JOIN clean_vendor_invoices i USING (vendor_invoice_id)
