WITH due AS (
    SELECT bill_date::date AS bill_date, s.*, e.event_type, e.new_mrr_local, e.new_mrr_gbp,
        if(billing_frequency = 'Monthly', e.new_mrr_local, e.new_arr_local) AS line_local,
        if(billing_frequency = 'Monthly', e.new_mrr_gbp, e.new_arr_gbp) AS line_gbp
    FROM generate_series(DATE '2023-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) dates(bill_date)
    JOIN clean_billing_subscriptions s ON contract_start_date <= bill_date AND (
        billing_frequency = 'Monthly'
        OR (billing_frequency = 'Annual' AND month(contract_start_date) = month(bill_date)))
    JOIN clean_subscription_events e
        ON e.subscription_id = s.subscription_id AND NOT e.is_defect_flag AND event_date <= bill_date
    QUALIFY row_number() OVER (PARTITION BY bill_date, s.subscription_id
        ORDER BY event_date DESC, coalesce(event_sequence, 0) DESC, event_id DESC) = 1
)
SELECT bill_date, customer_id, currency, count(*) AS line_count,
    sum(line_local) AS subtotal_local, sum(line_gbp) AS subtotal_gbp,
    subtotal_local + round(subtotal_local * CASE currency WHEN 'GBP' THEN 0.2 WHEN 'EUR' THEN 0.19 ELSE 0 END, 2)
        AS total_local,
    subtotal_gbp + round(subtotal_gbp * CASE currency WHEN 'GBP' THEN 0.2 WHEN 'EUR' THEN 0.19 ELSE 0 END, 2)
        AS total_gbp,
    bill_date + CASE first(payment_terms ORDER BY subscription_id)
        WHEN 'Due on Receipt' THEN 0 WHEN 'Net 60' THEN 60 WHEN 'Net 90' THEN 90 ELSE 30 END AS due_date
FROM due
WHERE lower(coalesce(event_type, '')) NOT IN ('churn', 'pause') AND new_mrr_local > 0 AND new_mrr_gbp > 0
GROUP BY bill_date, customer_id, currency
