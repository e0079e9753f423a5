WITH summed AS (
    SELECT month, customer_id, product_id, customer_segment, min(region_id) AS region_id,
        count(*) AS subscription_count, count(*) FILTER (is_active) AS active_count,
        sum(COLUMNS('_arr$')), bool_or(has_control_issue) AS has_control_issue,
        sum(new_arr + expansion_arr + price_increase_arr + renewal_arr - contraction_arr - churn_arr - pause_arr)
            AS explained
    FROM fct_subscription_monthly_states
    GROUP BY month, customer_id, product_id, customer_segment
)
SELECT * EXCLUDE (explained), round(ending_arr - beginning_arr - explained, 2) AS waterfall_variance,
    if(beginning_arr > 0, (expansion_arr + price_increase_arr) / beginning_arr, 0) AS expansion_rate,
    if(beginning_arr > 0, contraction_arr / beginning_arr, 0) AS contraction_rate,
    if(beginning_arr > 0, churn_arr / beginning_arr, 0) AS churn_rate,
    if(beginning_arr > 0, pause_arr / beginning_arr, 0) AS pause_rate,
    if(beginning_arr > 0, explained / beginning_arr, 0) AS net_movement_rate
FROM summed
