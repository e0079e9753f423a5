SELECT invoice_line_id, month, invoice_id, invoice_date, invoice_status, s.customer_id,
    coalesce(region_id, 'UNASSIGNED') AS region_id,
    if(s.revenue_category = 'Subscription Revenue', '4100', 'UNASSIGNED') AS account_code, status, recognised_gbp,
    days / sum(days) OVER (PARTITION BY invoice_line_id) AS day_ratio,
    c.customer_id IS NULL AS orphan_customer, invoice_defect, is_defect_flag AS line_defect
FROM revenue_recognition_schedule s
JOIN billed_lines USING (invoice_line_id)
LEFT JOIN clean_billing_customers c ON c.customer_id = s.customer_id
