WITH per_invoice AS (
    SELECT i.*, lines.*, cash.*
    FROM clean_billing_invoices i,
        (SELECT coalesce(sum(line_amount_gbp), 0) AS lined
        FROM clean_billing_invoice_lines l WHERE l.invoice_id = i.invoice_id) lines,
        (SELECT coalesce(sum(allocated_amount_gbp), 0) AS allocated,
            coalesce(sum(allocated_amount_gbp) FILTER (allocation_status = 'Over Applied'), 0) AS over_applied,
            avg(allocation_date - DATE '2020-01-01') AS cash_day
        FROM clean_payment_allocations a WHERE a.invoice_id = i.invoice_id) cash
    WHERE invoice_date IS NOT NULL
)
SELECT customer_id, date_trunc('month', invoice_date)::date AS month,
    coalesce(min(region_id), 'UNASSIGNED') AS region_id,
    count(*) AS invoice_count, count(*) FILTER (is_defect_flag) AS defective_count,
    count(*) FILTER (invoice_status = 'Overdue') AS overdue_count,
    count(*) FILTER (allocated < total_gbp - 0.01) AS under_allocated_count,
    count(*) FILTER (allocated > total_gbp + 0.01) AS over_allocated_count,
    sum(total_gbp) AS billed_gbp, sum(lined) AS line_gbp, sum(allocated) AS allocated_gbp,
    sum(over_applied) AS over_applied_gbp, sum(greatest(total_gbp - allocated, 0)) AS open_exposure_gbp,
    if(billed_gbp = 0, 0, allocated_gbp / billed_gbp) AS collection_rate,
    if(billed_gbp = 0, 0, least(allocated_gbp, billed_gbp) / billed_gbp) AS capped_rate,
    avg(cash_day - (invoice_date - DATE '2020-01-01')) AS avg_days_to_cash,
    CASE WHEN allocated_gbp = 0 THEN 'No Collections' WHEN allocated_gbp < billed_gbp - 0.01 THEN 'Partially Collected'
        WHEN allocated_gbp > billed_gbp + 0.01 THEN 'Over Collected' ELSE 'Fully Collected' END AS collection_status
FROM per_invoice LEFT JOIN clean_billing_customers USING (customer_id)
GROUP BY customer_id, month
