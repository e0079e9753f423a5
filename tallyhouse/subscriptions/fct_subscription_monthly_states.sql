WITH dated AS (
    SELECT *, date_trunc('month', event_date)::date AS event_month
    FROM fct_subscription_events
    WHERE subscription_id IS NOT NULL AND year(event_date) BETWEEN 2018 AND 2027
), latest AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id ORDER BY event_date DESC, event_sequence DESC NULLS LAST, event_id DESC) = 1
), months AS (
    SELECT unnest(generate_series(min(event_month), max(event_month), INTERVAL 1 MONTH))::date AS month FROM dated
), so_far AS (
    SELECT subscription_id, month,
        count(*) FILTER (event_month = month) AS event_count,
        sum(if(event_month < month, net_arr, 0)) AS beginning_arr,
        sum(if(event_month = month, COLUMNS('_arr$'), 0)),
        sum(net_arr) AS ending_arr, sum(net_mrr) AS ending_mrr,
        count(*) FILTER (event_type = 'Churn') > 0 AS is_churned,
        count(*) FILTER (event_type = 'Pause') > 0 AS is_paused,
        bool_or(missing_subscription OR (identity_break AND event_month = month)) AS has_bad_event
    FROM dated JOIN months ON event_month <= month
    GROUP BY subscription_id, month
)
SELECT so_far.* EXCLUDE (has_bad_event), customer_id, region_id, product_id, customer_segment,
    NOT is_churned AND NOT is_paused AND ending_arr >= 0.005 AS is_active,
    if(is_active, ending_arr, 0) AS active_arr,
    has_bad_event OR ending_arr <= -0.005 OR ending_mrr <= -0.005 AS has_control_issue
FROM so_far JOIN latest USING (subscription_id)
