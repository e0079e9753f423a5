SELECT 'invoice_arithmetic' AS rule, invoice_id AS row_id, is_defect_flag AS is_flagged FROM clean_billing_invoices
WHERE abs(subtotal_gbp + tax_amount_gbp - total_gbp) > 0.01
UNION ALL SELECT 'due_before_invoice', invoice_id, is_defect_flag
FROM clean_billing_invoices WHERE due_date < invoice_date
UNION ALL SELECT 'line_arithmetic', invoice_line_id, is_defect_flag FROM clean_billing_invoice_lines
WHERE abs(quantity::decimal(38,4) * unit_price_gbp - line_amount_gbp) > 0.01
UNION ALL SELECT 'service_period_order', invoice_line_id, is_defect_flag FROM clean_billing_invoice_lines
WHERE service_period_end < service_period_start
UNION ALL SELECT 'allocation_not_positive', allocation_id, is_defect_flag FROM clean_payment_allocations
WHERE allocated_amount_gbp <= 0
UNION ALL SELECT 'terminal_not_zero', event_id, is_defect_flag FROM clean_subscription_events
WHERE is_terminal_event AND new_arr_gbp <> 0
UNION ALL SELECT 'wrong_side', journal_line_id, is_defect_flag FROM clean_gl_journal_lines
WHERE CASE dc_indicator WHEN 'D' THEN credit_gbp WHEN 'C' THEN debit_gbp END <> 0
UNION ALL SELECT 'period_mismatch', journal_line_id, is_defect_flag FROM clean_gl_journal_lines
WHERE posting_period <> date_trunc('month', journal_date)
UNION ALL SELECT 'vendor_arithmetic', vendor_invoice_id, is_defect_flag FROM clean_vendor_invoices
WHERE abs(subtotal_gbp + tax_amount_gbp - total_gbp) > 0.01
