WITH snapshots AS (
    SELECT last_day(month) AS snapshot_date
    FROM generate_series(DATE '2023-01-01', DATE '2026-05-01', INTERVAL 1 MONTH) months(month)
    UNION ALL SELECT DATE '2026-06-03'
)
SELECT i.invoice_id, snapshot_date, i.customer_id, i.currency,
    sum(if(allocation_date <= snapshot_date, allocated_amount_gbp, 0)) AS paid_gbp,
    total_gbp - paid_gbp AS open_gbp,
    total_local - sum(if(allocation_date <= snapshot_date, allocated_amount_local, 0)) AS open_local,
    if(snapshot_date > due_date, snapshot_date - due_date, 0) AS days_past_due,
    CASE WHEN open_gbp < -0.05 THEN 'Overpaid' WHEN open_gbp <= 0.05 THEN 'Closed' WHEN days_past_due = 0 THEN 'Current'
        WHEN days_past_due <= 30 THEN '1-30' WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90'
        WHEN days_past_due <= 120 THEN '91-120' ELSE '120+' END AS bucket
FROM clean_billing_invoices i
JOIN snapshots ON invoice_date <= snapshot_date
LEFT JOIN clean_payment_allocations a ON a.invoice_id = i.invoice_id
GROUP BY i.invoice_id, snapshot_date, i.customer_id, i.currency, total_gbp, total_local, due_date
