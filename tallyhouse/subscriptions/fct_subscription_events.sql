SELECT e.event_id, e.subscription_id,
    coalesce(c.customer_id, 'UNASSIGNED') AS customer_id,
    coalesce(c.region_id, 'UNASSIGNED') AS region_id,
    coalesce(s.product_id, 'UNKNOWN_PRODUCT') AS product_id,
    coalesce(s.customer_segment, 'Unknown') AS customer_segment,
    e.event_date, e.event_sequence, t.event_type,
    if(t.event_type = 'New' AND arr_delta_gbp > 0, arr_delta_gbp, 0) AS new_arr,
    if(t.event_type = 'Expansion' AND arr_delta_gbp > 0, arr_delta_gbp, 0) AS expansion_arr,
    if(t.event_type = 'Price Increase' AND arr_delta_gbp > 0, arr_delta_gbp, 0) AS price_increase_arr,
    if(t.event_type = 'Contraction' AND arr_delta_gbp < 0, -arr_delta_gbp, 0) AS contraction_arr,
    if(t.event_type = 'Churn' AND arr_delta_gbp < 0, -arr_delta_gbp, 0) AS churn_arr,
    if(t.event_type = 'Pause' AND arr_delta_gbp < 0, -arr_delta_gbp, 0) AS pause_arr,
    if(t.event_type = 'Renewal', arr_delta_gbp, 0) AS renewal_arr,
    arr_delta_gbp AS net_arr, mrr_delta_gbp AS net_mrr,
    s.subscription_id IS NULL AS missing_subscription,
    round(previous_arr_gbp + arr_delta_gbp - new_arr_gbp, 2) <> 0
        OR round(previous_mrr_gbp + mrr_delta_gbp - new_mrr_gbp, 2) <> 0 AS identity_break
FROM clean_subscription_events e
JOIN (SELECT DISTINCT event_id, event_type FROM stg_subscription_events) t ON t.event_id = e.event_id
LEFT JOIN clean_billing_subscriptions s ON s.subscription_id = e.subscription_id
LEFT JOIN clean_billing_customers c ON c.customer_id = e.customer_id
