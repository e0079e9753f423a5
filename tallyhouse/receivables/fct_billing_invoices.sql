SELECT invoice_id, md5(invoice_id) AS invoice_hk, md5(customer_id) AS customer_hk,
    md5(coalesce(region_id, 'UNASSIGNED')) AS region_hk,
    md5(coalesce(invoice_date::text, 'UNASSIGNED')) AS invoice_date_hk,
    md5(coalesce(due_date::text, 'UNASSIGNED')) AS due_date_hk,
    customer_id, invoice_date, due_date, invoice_status, currency, total_gbp,
    total_local - subtotal_local - tax_amount_local AS rounding_delta_local,
    total_gbp - subtotal_gbp - tax_amount_gbp AS rounding_delta_gbp,
    (due_date < invoice_date) IS TRUE AS due_before_invoice,
    (billing_period_end < billing_period_start) IS TRUE AS invalid_period, is_defect_flag AS is_defect
FROM clean_billing_invoices LEFT JOIN clean_billing_customers USING (customer_id)
