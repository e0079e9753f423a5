WITH amounts(tieout, dated, in_mart, in_source) AS (
    SELECT unnest(['billed', 'collected']), month, unnest([billed_gbp, allocated_gbp]), 0 FROM mart_customer_collections
    UNION ALL SELECT 'billed_lines', month, billed_gbp, 0 FROM mart_revenue_waterfall
    UNION ALL SELECT 'arr', month, net_arr, 0 FROM mart_arr_movement
    UNION ALL SELECT unnest(['spend', 'paid']), month, unnest([spend_gbp, paid_gbp]), 0 FROM mart_ap_working_capital
    UNION ALL SELECT 'billed', invoice_date, 0, total_gbp FROM clean_billing_invoices
    UNION ALL SELECT 'collected', invoice_date, 0, allocated_amount_gbp
    FROM clean_payment_allocations LEFT JOIN clean_billing_invoices USING (invoice_id)
    UNION ALL SELECT 'billed_lines', invoice_date, 0, line_amount_gbp
    FROM clean_billing_invoice_lines LEFT JOIN clean_billing_invoices USING (invoice_id)
    UNION ALL SELECT 'arr', event_date, 0, arr_delta_gbp FROM clean_subscription_events
    UNION ALL SELECT 'spend', invoice_date, 0, total_gbp FROM clean_vendor_invoices
    UNION ALL SELECT 'paid', payment_date, 0, payment_amount_gbp FROM clean_vendor_payments
)
SELECT tieout, coalesce(strftime(dated, '%Y-%m'), 'UNDATED') AS period, sum(in_mart) AS mart_gbp,
    sum(in_source) AS source_gbp, mart_gbp - source_gbp AS variance_gbp,
    if(abs(variance_gbp) <= 0.01, 'PASS', 'FAIL') AS status
FROM amounts GROUP BY tieout, period
