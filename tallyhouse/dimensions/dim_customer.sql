WITH counted AS (
    SELECT customer_id, md5(customer_id) AS customer_hk, customer_name, customer_segment, customer_status,
        coalesce(industry, 'Unknown') AS industry, region_id, md5(region_id) AS region_hk,
        CASE customer_segment WHEN 'Enterprise' THEN 10 WHEN 'Mid-Market' THEN 20 WHEN 'SMB' THEN 30 ELSE 99 END
            AS segment_sort,
        (SELECT count(*) FROM clean_billing_subscriptions WHERE customer_id = c.customer_id) AS subscription_rows,
        (SELECT count(*) FROM clean_billing_invoices WHERE customer_id = c.customer_id) AS invoice_rows,
        (SELECT count(*) FROM clean_billing_invoice_lines WHERE customer_id = c.customer_id) AS invoice_line_rows,
        (SELECT count(*) FROM clean_billing_payments WHERE customer_id = c.customer_id) AS payment_rows
    FROM clean_billing_customers c
    UNION ALL
    SELECT 'UNASSIGNED', md5('UNASSIGNED'), 'Unassigned Customer', 'Unassigned', 'Unassigned', 'Unassigned',
        'UNASSIGNED', md5('UNASSIGNED'), -1, 0, 0, 0, 0
)
SELECT *, greatest(subscription_rows, invoice_rows, invoice_line_rows, payment_rows) > 0 AS has_activity FROM counted
