SELECT customer_id, row_number() OVER (ORDER BY open_exposure_gbp DESC, customer_id) AS position, month,
    coalesce(customer_name, customer_id) AS customer_name, coalesce(customer_segment, 'Unknown') AS customer_segment,
    m.region_id, billed_gbp, allocated_gbp, open_exposure_gbp, overdue_count, collection_status
FROM mart_customer_collections m LEFT JOIN clean_billing_customers USING (customer_id)
WHERE open_exposure_gbp > 0
    AND month = (SELECT max(month) FROM mart_customer_collections WHERE year(month) = 2026 AND billed_gbp > 0)
QUALIFY position <= 25
