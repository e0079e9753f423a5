WITH changed AS (
    SELECT subscription_id, date_trunc('month', event_date)::date AS month, sum(net_mrr) AS net_mrr
    FROM fct_subscription_events GROUP BY ALL
), opened AS (
    SELECT *, coalesce(lag(ending_mrr) OVER (PARTITION BY subscription_id ORDER BY month), 0) AS opening
    FROM fct_subscription_monthly_states LEFT JOIN changed USING (subscription_id, month)
), scoped AS (
    SELECT 'Company Total' AS scope, 'ALL' AS member, * FROM opened
    UNION ALL SELECT 'Region Total', region_id, * FROM opened
    UNION ALL SELECT 'Segment Total', customer_segment, * FROM opened
    UNION ALL SELECT 'Product Total', product_id, * FROM opened
)
SELECT month, scope, member, count(*) AS subscription_count, count(*) FILTER (is_active) AS active_count,
    count(DISTINCT customer_id) FILTER (is_active) AS active_customers, sum(opening) AS beginning_mrr,
    coalesce(sum(net_mrr), 0) AS net_mrr, sum(ending_mrr) AS ending_mrr,
    sum(if(ending_mrr >= 0.005 AND NOT is_churned AND NOT is_paused, ending_mrr, 0)) AS active_mrr
FROM scoped
GROUP BY month, scope, member
