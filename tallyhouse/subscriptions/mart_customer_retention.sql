WITH summed AS (
    SELECT month, customer_id, customer_segment, min(region_id) AS region_id, sum(COLUMNS('_arr$')),
        sum(contraction_arr + churn_arr + pause_arr) AS losses, bool_or(has_control_issue) AS any_issue
    FROM fct_subscription_monthly_states
    GROUP BY month, customer_id, customer_segment
)
SELECT month, customer_id, customer_segment, region_id, beginning_arr, active_arr,
    greatest(beginning_arr - losses, 0) AS gross_retained_arr,
    beginning_arr + expansion_arr + price_increase_arr - losses AS net_retained_arr,
    CASE WHEN beginning_arr > 0 THEN least(gross_retained_arr / beginning_arr, 1) END AS grr,
    CASE WHEN beginning_arr > 0 THEN net_retained_arr / beginning_arr END AS nrr,
    CASE WHEN beginning_arr > 0 THEN (net_retained_arr + renewal_arr) / beginning_arr END AS nrr_with_renewal,
    CASE WHEN beginning_arr > 0 THEN
            CASE WHEN active_arr > 0 THEN 'Retained' WHEN churn_arr > 0 THEN 'Churned'
                WHEN pause_arr > 0 THEN 'Paused' ELSE 'Inactive' END
        WHEN beginning_arr = 0 AND active_arr > 0 AND new_arr > 0 THEN 'New' ELSE 'None'
    END AS logo_status,
    any_issue OR logo_status = 'Inactive' AS has_control_issue
FROM summed
