SELECT l.* REPLACE (coalesce(revenue_category, 'Unknown') AS revenue_category), invoice_date, invoice_status,
    i.is_defect_flag AS invoice_defect, date_trunc('month', invoice_date)::date AS billed_month
FROM clean_billing_invoice_lines l JOIN clean_billing_invoices i USING (invoice_id)
WHERE invoice_date IS NOT NULL
