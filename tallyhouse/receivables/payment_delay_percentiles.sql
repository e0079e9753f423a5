WITH grouped AS (
    SELECT date_trunc('month', invoice_date)::date AS month, i.currency, count(*) AS allocation_count,
        list_sort(list(allocation_date - due_date)) AS delays
    FROM clean_payment_allocations JOIN clean_billing_invoices i USING (invoice_id)
    WHERE allocated_amount_gbp > 0 AND allocation_date - due_date IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[ceil(allocation_count * 0.5)::int] AS p50_days,
    delays[ceil(allocation_count * 0.9)::int] AS p90_days, delays[ceil(allocation_count * 0.99)::int] AS p99_days
FROM grouped
