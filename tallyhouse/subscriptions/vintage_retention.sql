WITH balances AS (
    SELECT customer_id, month, sum(active_arr) AS closing FROM fct_subscription_monthly_states GROUP BY ALL
), won AS (
    SELECT customer_id, min(month) AS vintage, arg_min(closing, month) AS opening
    FROM balances WHERE closing > 0 GROUP BY customer_id
), followed AS (
    SELECT *, bool_and(closing > 0) OVER (PARTITION BY customer_id ORDER BY month) AS is_unbroken
    FROM balances JOIN won USING (customer_id) WHERE month >= vintage
)
SELECT vintage, month, date_diff('month', vintage, month) AS age_months, count(*) AS opening_customers,
    count(*) FILTER (closing > 0) AS retained_customers, count(*) FILTER (is_unbroken) AS unbroken_customers,
    sum(opening) AS opening_arr, sum(closing) AS closing_arr, sum(least(opening, closing)) AS gross_retained_arr,
    closing_arr / opening_arr AS nrr, gross_retained_arr / opening_arr AS grr,
    retained_customers / opening_customers AS logo_retention
FROM followed
GROUP BY vintage, month
