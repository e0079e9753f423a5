WITH summed AS (
    SELECT month, customer_segment, sum(COLUMNS('^(beginning|gross_retained|net_retained)_arr$')),
        count(*) FILTER (beginning_arr > 0) AS beginning_customers,
        count(*) FILTER (logo_status = 'Retained') AS retained_customers,
        count(*) FILTER (logo_status = 'Churned') AS churned_customers,
        count(*) FILTER (logo_status = 'Paused') AS paused_customers,
        count(*) FILTER (logo_status = 'New') AS new_customers
    FROM mart_customer_retention GROUP BY ALL
)
SELECT *, CASE WHEN beginning_arr > 0 THEN greatest(0, least(1, gross_retained_arr / beginning_arr)) END AS grr,
    CASE WHEN beginning_arr > 0 THEN net_retained_arr / beginning_arr END AS nrr,
    retained_customers / nullif(beginning_customers, 0) AS logo_retention,
    churned_customers / nullif(beginning_customers, 0) AS logo_churn
FROM summed
