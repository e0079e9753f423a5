WITH members AS (
    SELECT customer_id, customer_segment, year(month) + 1 AS cohort_year, active_arr AS opening
    FROM mart_customer_retention WHERE month(month) = 12 AND active_arr > 0
), followed AS (
    SELECT month, customer_segment, opening, coalesce(active_arr, 0) AS closing
    FROM members
    JOIN (SELECT DISTINCT month FROM mart_customer_retention) ON year(month) = cohort_year
    LEFT JOIN mart_customer_retention USING (customer_id, customer_segment, month)
)
SELECT month, customer_segment, count(*) AS opening_customers, count(*) FILTER (closing > 0) AS retained_customers,
    sum(opening) AS opening_arr, sum(closing) AS closing_arr, sum(least(opening, closing)) AS gross_retained_arr,
    closing_arr / opening_arr AS nrr, gross_retained_arr / opening_arr AS grr,
    retained_customers / opening_customers AS logo_retention
FROM followed
GROUP BY month, customer_segment
