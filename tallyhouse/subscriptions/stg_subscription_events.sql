SELECT event_id, subscription_id, customer_id, event_sequence, event_date,
    CASE lower(event_type)
        WHEN 'new' THEN 'New' WHEN 'renewal' THEN 'Renewal' WHEN 'expansion' THEN 'Expansion'
        WHEN 'contraction' THEN 'Contraction' WHEN 'price_increase' THEN 'Price Increase'
        WHEN 'churn' THEN 'Churn' WHEN 'pause' THEN 'Pause'
    END AS event_type,
    event_reason, previous_mrr_gbp, new_mrr_gbp, mrr_delta_gbp, previous_arr_gbp, new_arr_gbp, arr_delta_gbp,
    currency, is_terminal_event, is_defect_flag AS is_defect, created_at
FROM typed_subscription_events
