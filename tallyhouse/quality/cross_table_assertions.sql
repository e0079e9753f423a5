WITH happened AS (
    SELECT subscription_id, date_trunc('month', event_date)::date AS month, count(*) AS event_count,
        sum(COLUMNS('_(arr|mrr)$'))
    FROM fct_subscription_events GROUP BY ALL
), stated AS (
    SELECT *, coalesce(lag(ending_mrr) OVER (PARTITION BY subscription_id ORDER BY month), 0) AS opening_mrr
    FROM fct_subscription_monthly_states
), stated_months AS (
    SELECT month, sum(beginning_arr) AS opening, sum(active_arr) AS active FROM stated GROUP BY ALL
), units AS (
    SELECT 'state_event_tieout' AS assertion, coalesce(s.month, e.month) AS month,
        list_bool_or([round(coalesce(pair[1], 0) - coalesce(pair[2], 0), 2) <> 0 FOR pair IN [
            [s.event_count, e.event_count], [s.new_arr, e.new_arr], [s.expansion_arr, e.expansion_arr],
            [s.price_increase_arr, e.price_increase_arr], [s.contraction_arr, e.contraction_arr],
            [s.churn_arr, e.churn_arr], [s.pause_arr, e.pause_arr], [s.renewal_arr, e.renewal_arr],
            [s.net_arr, e.net_arr]]]) AS fails
    FROM (SELECT * FROM stated WHERE event_count > 0) s
    FULL JOIN happened e ON s.subscription_id = e.subscription_id AND s.month = e.month
    UNION ALL
    SELECT 'mrr_continuity', month, round(ending_mrr - opening_mrr - coalesce(net_mrr, 0), 2) <> 0
    FROM stated LEFT JOIN happened USING (subscription_id, month)
    UNION ALL
    SELECT 'arr_state_tieout', month, round(opening - coalesce(sum(beginning_arr), 0), 2) <> 0
        OR round(active - coalesce(sum(active_arr), 0), 2) <> 0
    FROM stated_months LEFT JOIN mart_arr_movement USING (month) GROUP BY month, opening, active
    UNION ALL
    SELECT 'retention_state_tieout', month, round(opening - coalesce(sum(beginning_arr), 0), 2) <> 0
        OR round(active - coalesce(sum(active_arr), 0), 2) <> 0
    FROM stated_months LEFT JOIN mart_customer_retention USING (month) GROUP BY month, opening, active
    UNION ALL
    SELECT 'arr_waterfall', month, round(waterfall_variance, 2) <> 0 FROM mart_arr_movement
    UNION ALL
    SELECT 'recognition_rollforward', month,
        abs(round(r.recognised_local - coalesce(sum(s.recognised_local), 0), 2)) > 0.01
        OR abs(round(r.recognised_gbp - coalesce(sum(s.recognised_gbp), 0), 2)) > 0.01
    FROM deferred_revenue_rollforward r
    LEFT JOIN revenue_recognition_schedule s USING (month, currency, revenue_category)
    GROUP BY month, currency, revenue_category, r.recognised_local, r.recognised_gbp
    UNION ALL
    SELECT 'executive_collections', month, round(x.billed_gbp - coalesce(sum(c.billed_gbp), 0), 2) <> 0
        OR round(x.allocated_gbp - coalesce(sum(c.allocated_gbp), 0), 2) <> 0
        OR round(x.open_exposure_gbp - coalesce(sum(c.open_exposure_gbp), 0), 2) <> 0
    FROM mart_executive_command_center x LEFT JOIN mart_customer_collections c USING (month)
    WHERE scope = 'Company Total'
    GROUP BY month, x.billed_gbp, x.allocated_gbp, x.open_exposure_gbp
)
SELECT assertion, coalesce(strftime(month, '%Y-%m'), 'UNDATED') AS period, count(*) AS checked,
    count(*) FILTER (fails) AS failures, if(failures = 0, 'PASS', 'FAIL') AS status
FROM units
GROUP BY 1, 2
