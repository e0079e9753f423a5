WITH movement AS (
    SELECT month, sum(COLUMNS('_count$'))::bigint, sum(COLUMNS('_arr$')),
        count(*) FILTER (has_control_issue) AS exception_count
    FROM mart_arr_movement GROUP BY ALL
), customers AS (
    SELECT month, customer_id, sum(COLUMNS('_arr$')) FROM fct_subscription_monthly_states GROUP BY ALL
), logos AS (
    SELECT month, count(*) FILTER (beginning_arr > 0) AS beginning_customers,
        count(*) FILTER (beginning_arr = 0 AND active_arr > 0 AND new_arr > 0) AS new_customers,
        count(*) FILTER (beginning_arr > 0 AND active_arr = 0 AND churn_arr > 0) AS churned_customers,
        count(*) FILTER (beginning_arr > 0 AND active_arr = 0 AND churn_arr = 0 AND pause_arr > 0) AS paused_customers,
        count(*) FILTER (active_arr > 0) AS active_customers,
        avg((active_arr > 0)::int) FILTER (beginning_arr > 0) AS logo_retention,
        avg((active_arr = 0 AND churn_arr > 0)::int) FILTER (beginning_arr > 0) AS logo_churn
    FROM customers GROUP BY ALL
), retention AS (
    SELECT month,
        CASE WHEN sum(beginning_arr) > 0 THEN least(sum(gross_retained_arr) / sum(beginning_arr), 1) END AS grr,
        CASE WHEN sum(beginning_arr) > 0 THEN sum(net_retained_arr) / sum(beginning_arr) END AS nrr
    FROM mart_customer_retention GROUP BY ALL
), monthly AS (
    SELECT month, COLUMNS('_mrr$') FROM mrr_movement WHERE scope = 'Company Total'
)
SELECT *, CASE WHEN beginning_arr > 0 THEN churn_arr / beginning_arr END AS gross_churn_rate
FROM movement JOIN logos USING (month) JOIN retention USING (month) JOIN monthly USING (month)
