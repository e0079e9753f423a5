SELECT vendor_invoice_id, md5(vendor_invoice_id) AS vendor_invoice_hk, md5(vendor_id) AS vendor_hk, vendor_id,
    invoice_date, due_date, date_trunc('month', posting_date)::date AS posting_month, currency,
    coalesce(payment_status, 'Unknown') AS payment_status, total_gbp,
    round(subtotal_local + tax_amount_local - total_local, 2) AS variance_local,
    round(subtotal_gbp + tax_amount_gbp - total_gbp, 2) AS variance_gbp,
    (defect_type = 'DUPLICATE_VENDOR_INVOICE') IS TRUE AS is_duplicate,
    (defect_type = 'AP_CUTOFF_FAILURE') IS TRUE AS is_cutoff_failure,
    total_gbp <= 0 AS is_not_positive, is_defect_flag AS is_defect
FROM clean_vendor_invoices
