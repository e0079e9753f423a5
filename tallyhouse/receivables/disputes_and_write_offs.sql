WITH owed AS (
    SELECT *, greatest(total_gbp - (
        SELECT coalesce(sum(allocated_amount_gbp), 0) FROM clean_payment_allocations a WHERE a.invoice_id = i.invoice_id
    ), 0) AS open_gbp
    FROM clean_billing_invoices i WHERE invoice_date IS NOT NULL
)
SELECT customer_id, date_trunc('month', invoice_date)::date AS month, coalesce(region_id, 'UNASSIGNED') AS region_id,
    count(*) AS invoice_count,
    count(*) FILTER (invoice_status = 'Disputed') AS disputed_count,
    count(*) FILTER (invoice_status = 'Written Off') AS written_off_count,
    sum(total_gbp) AS billed_gbp,
    sum(if(invoice_status = 'Disputed', total_gbp, 0)) AS disputed_gbp,
    sum(if(invoice_status = 'Written Off', total_gbp, 0)) AS written_off_gbp,
    sum(if(invoice_status = 'Disputed', open_gbp, 0)) AS disputed_open_gbp,
    sum(if(invoice_status = 'Written Off', open_gbp, 0)) AS written_off_open_gbp
FROM owed LEFT JOIN clean_billing_customers USING (customer_id)
GROUP BY 1, 2, 3
HAVING disputed_count + written_off_count > 0
