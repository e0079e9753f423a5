WITH links(child_table, child_id, is_defect, link_column, missing_value) AS (
    SELECT 'billing_subscriptions', subscription_id, is_defect_flag, 'customer_id', customer_id
    FROM clean_billing_subscriptions
    UNION ALL SELECT 'billing_invoices', invoice_id, is_defect_flag, 'customer_id', customer_id
    FROM clean_billing_invoices
    UNION ALL SELECT 'billing_payments', payment_id, is_defect_flag, 'customer_id', customer_id
    FROM clean_billing_payments
    UNION ALL SELECT 'subscription_events', event_id, is_defect_flag, 'subscription_id', subscription_id
    FROM clean_subscription_events
    UNION ALL SELECT 'billing_invoice_lines', invoice_line_id, is_defect_flag, unnest(['subscription_id',
        'invoice_id']),
        unnest([subscription_id, invoice_id]) FROM clean_billing_invoice_lines
    UNION ALL SELECT 'payment_allocations', allocation_id, is_defect_flag, unnest(['invoice_id', 'payment_id']),
        unnest([invoice_id, payment_id]) FROM clean_payment_allocations
    UNION ALL SELECT 'vendor_payments', vendor_payment_id, is_defect_flag, 'vendor_invoice_id', vendor_invoice_id
    FROM clean_vendor_payments
), parents(link_column, missing_value) AS (
    SELECT 'customer_id', customer_id FROM clean_billing_customers
    UNION ALL SELECT 'subscription_id', subscription_id FROM clean_billing_subscriptions
    UNION ALL SELECT 'invoice_id', invoice_id FROM clean_billing_invoices
    UNION ALL SELECT 'payment_id', payment_id FROM clean_billing_payments
    UNION ALL SELECT 'vendor_invoice_id', vendor_invoice_id FROM clean_vendor_invoices
)
SELECT * EXCLUDE (is_defect) FROM links ANTI JOIN parents USING (link_column, missing_value) WHERE NOT is_defect
