SELECT payment_id, md5(payment_id) AS payment_hk, md5(customer_id) AS customer_hk,
    md5(coalesce(payment_date::text, 'UNASSIGNED')) AS date_hk,
    customer_id, payment_date, payment_method, payment_status, currency, payment_amount_local, payment_amount_gbp,
    (payment_status IN ('Fully Applied', 'Partially Applied', 'Unapplied')) IS TRUE AS is_cash_realised,
    payment_amount_local < 0 OR payment_amount_gbp < 0 AS is_negative,
    payment_id IN (SELECT payment_id FROM typed_billing_payments WHERE 0 IN (payment_amount_local, payment_amount_gbp))
        AS is_zero,
    is_defect_flag AS is_defect
FROM clean_billing_payments
