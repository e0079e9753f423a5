WITH itemised AS (
    SELECT * FROM clean_billing_invoices LEFT JOIN (
        SELECT invoice_id, list_sort(list(coalesce(subscription_id, '') || ' ' || line_amount_local)) AS items
        FROM clean_billing_invoice_lines GROUP BY ALL) USING (invoice_id)
), found AS (
    SELECT invoice_id, 'DUPLICATE_INVOICE' AS finding FROM itemised WHERE items IS NOT NULL AND invoice_date IS NOT NULL
    QUALIFY invoice_id > min(invoice_id) OVER (PARTITION BY customer_id, currency, invoice_date, items)
    UNION
    SELECT invoice_id, 'TAX_CALCULATION_ERROR' FROM itemised
    WHERE abs(tax_amount_local
        - round(subtotal_local * CASE currency WHEN 'GBP' THEN 0.2 WHEN 'EUR' THEN 0.19 ELSE 0 END, 2)) > 0.01
    UNION
    SELECT invoice_id, 'PAYMENT_TERM_MISMATCH' FROM itemised
    WHERE due_date <> invoice_date + CASE WHEN payment_terms ILIKE '%receipt%' THEN 0
        WHEN payment_terms LIKE '%90%' THEN 90 WHEN payment_terms LIKE '%60%' THEN 60 ELSE 30 END
    UNION
    SELECT invoice_id, 'ZERO_VALUE_INVOICE' FROM itemised WHERE total_local = 0 AND total_gbp = 0
    UNION
    SELECT invoice_id, 'CURRENCY_MISMATCH'
    FROM itemised i JOIN clean_billing_invoice_lines l USING (invoice_id) WHERE i.currency <> l.currency
    UNION
    SELECT invoice_id, 'INVOICE_AFTER_CHURN'
    FROM itemised JOIN clean_billing_invoice_lines l USING (invoice_id)
    JOIN clean_subscription_events e
        ON e.subscription_id = l.subscription_id AND NOT e.is_defect_flag AND event_date < invoice_date
    QUALIFY lower(event_type) = 'churn' AND row_number() OVER (
        PARTITION BY invoice_line_id ORDER BY event_date DESC, coalesce(event_sequence, 0) DESC, event_id DESC) = 1
)
SELECT invoice_id, finding, customer_id, invoice_date, total_gbp,
    defect_type IS NOT DISTINCT FROM finding AS is_labelled
FROM found JOIN itemised USING (invoice_id)
