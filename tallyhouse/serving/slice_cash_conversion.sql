SELECT month, m.region_id, coalesce(customer_segment, 'Unknown') AS customer_segment, count(*) AS customer_count,
    sum(COLUMNS('^(invoice|overdue|defective)_count$'))::bigint,
    sum(COLUMNS('^(billed|allocated|over_applied|open_exposure)_gbp$')),
    CASE WHEN sum(billed_gbp) > 0 THEN sum(allocated_gbp) / sum(billed_gbp) END AS collection_rate
FROM mart_customer_collections m LEFT JOIN clean_billing_customers USING (customer_id)
GROUP BY 1, 2, 3
