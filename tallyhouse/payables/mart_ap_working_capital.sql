WITH invoiced AS (
    SELECT vendor_id, date_trunc('month', invoice_date)::date AS month, count(*) AS invoices, sum(total_gbp) AS spend,
        sum(total_gbp) FILTER (is_duplicate) AS duplicated, sum(total_gbp) FILTER (is_cutoff_failure) AS cut_off,
        bool_or(is_defect) AS invoice_exception
    FROM fct_vendor_invoices WHERE invoice_date IS NOT NULL GROUP BY ALL
), settled AS (
    SELECT vendor_id, date_trunc('month', payment_date)::date AS month, sum(payment_amount_gbp) AS paid,
        avg(cycle_days) AS avg_cycle_days, min(cycle_days) AS min_cycle_days, max(cycle_days) AS max_cycle_days,
        bool_or(has_exception) AS payment_exception
    FROM fct_vendor_payments WHERE payment_date IS NOT NULL GROUP BY ALL
), aged AS (
    SELECT vendor_id, DATE '2026-06-01' AS month, sum(open_gbp) AS owed,
        sum(open_gbp) FILTER (days_past_due > 0) AS overdue, bool_or(has_exception) AS ageing_exception
    FROM fct_ap_ageing_snapshot GROUP BY ALL
)
SELECT vendor_id, month, coalesce(invoices, 0) AS invoice_count, coalesce(spend, 0) AS spend_gbp,
    coalesce(duplicated, 0) AS duplicate_gbp, coalesce(cut_off, 0) AS cutoff_gbp, coalesce(paid, 0) AS paid_gbp,
    coalesce(owed, 0) AS open_ap_gbp, coalesce(overdue, 0) AS overdue_ap_gbp,
    avg_cycle_days, min_cycle_days, max_cycle_days,
    CASE WHEN spend > 0 THEN open_ap_gbp / spend * day(last_day(month)) END AS dpo_days,
    if(sum(spend) OVER whole > 0, 100 * spend_gbp / sum(spend) OVER whole, 0) AS spend_share_pct,
    if(sum(owed) OVER whole > 0, 100 * open_ap_gbp / sum(owed) OVER whole, 0) AS open_share_pct,
    (invoice_exception OR payment_exception OR ageing_exception) IS TRUE AS has_exception
FROM invoiced FULL JOIN settled USING (vendor_id, month) FULL JOIN aged USING (vendor_id, month)
WINDOW whole AS (PARTITION BY month)
