SELECT month,
    CASE WHEN product_id IN ('100', '101', '102') THEN 'Core' WHEN product_id IN ('103', '104', '105') THEN 'Analytics'
        WHEN product_id IN ('106', '107', '108') THEN 'AI'
        WHEN product_id IN ('109', '110', '111') THEN 'Professional Services'
        WHEN product_id = '112' THEN 'Legacy' ELSE 'Other' END AS product_family,
    customer_segment, sum(active_count)::bigint AS active_count, sum(COLUMNS('^(active|ending|net)_arr$')),
    sum(new_arr + expansion_arr + price_increase_arr) AS gain_arr,
    sum(contraction_arr + churn_arr + pause_arr) AS loss_arr,
    count(*) FILTER (has_control_issue) AS exception_count
FROM mart_arr_movement GROUP BY ALL
