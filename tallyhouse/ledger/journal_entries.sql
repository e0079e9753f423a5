SELECT *, date_trunc('month', journal_date)::date AS entry_month
FROM (
    SELECT * FROM post_customer_invoices
    UNION ALL BY NAME SELECT * FROM post_customer_payments
    UNION ALL BY NAME SELECT * FROM post_revenue_recognition
    UNION ALL BY NAME SELECT * FROM post_vendor_invoices
    UNION ALL BY NAME SELECT * FROM post_vendor_payments)
