SELECT invoice_line_id, invoice_id, l.customer_id, coalesce(region_id, 'UNASSIGNED') AS region_id, product_id,
    line_type, l.currency, invoice_date, invoice_status, line_amount_gbp,
    line_amount_local - quantity::decimal(38,4) * unit_price_local AS rounding_delta_local,
    line_amount_gbp - quantity::decimal(38,4) * unit_price_gbp AS rounding_delta_gbp,
    (service_period_end < service_period_start) IS TRUE AS invalid_service_period,
    i.invoice_id IS NULL AS is_orphan, l.is_defect_flag AS is_defect
FROM clean_billing_invoice_lines l
LEFT JOIN clean_billing_invoices i USING (invoice_id)
LEFT JOIN clean_billing_customers c ON c.customer_id = l.customer_id
