SELECT allocation_id, payment_id, invoice_id, a.customer_id, allocation_date, allocation_status, allocated_amount_gbp,
    total_gbp AS invoice_total_gbp, payment_amount_gbp, allocation_date - invoice_date AS days_from_invoice,
    allocation_date - due_date AS days_from_due, allocation_date - payment_date AS days_from_payment,
    i.invoice_id IS NULL AS orphan_invoice, p.payment_id IS NULL AS orphan_payment
FROM clean_payment_allocations a
LEFT JOIN clean_billing_invoices i USING (invoice_id)
LEFT JOIN clean_billing_payments p USING (payment_id)
