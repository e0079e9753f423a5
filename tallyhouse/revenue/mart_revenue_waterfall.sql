WITH billed AS (
    SELECT customer_id, billed_month AS month, currency, count(DISTINCT invoice_id) AS invoices, count(*) AS lines,
        sum(line_amount_gbp) AS billed, count(*) FILTER (is_unscheduled) AS unscheduled,
        sum(line_amount_gbp) FILTER (is_unscheduled) AS leaked
    FROM (
        SELECT *, invoice_line_id NOT IN (SELECT invoice_line_id FROM revenue_recognition_schedule) AS is_unscheduled
        FROM billed_lines)
    GROUP BY ALL
), recognised AS (
    SELECT customer_id, month, currency, sum(recognised_gbp) FILTER (status = 'Actual') AS actual,
        sum(recognised_gbp) FILTER (status = 'Scheduled') AS scheduled, bool_or(recognised_gbp = 0) AS has_zero
    FROM revenue_recognition_schedule GROUP BY ALL
)
SELECT customer_id, month, currency, coalesce(region_id, 'UNASSIGNED') AS region_id,
    coalesce(invoices, 0) AS invoice_count, coalesce(lines, 0) AS line_count,
    coalesce(unscheduled, 0) AS unscheduled_lines, coalesce(billed.billed, 0) AS billed_gbp,
    coalesce(leaked, 0) AS leakage_gbp, coalesce(actual, 0) AS recognised_actual_gbp,
    coalesce(scheduled, 0) AS recognised_scheduled_gbp,
    CASE WHEN lines IS NULL THEN 'Recognition Only' WHEN has_zero IS NULL THEN 'Billing Only' ELSE 'Both' END
        AS lifecycle,
    scheduled IS NOT NULL AND lines IS NULL AS is_backlog,
    coalesce(unscheduled > 0 OR has_zero, false) AS has_exception
FROM billed FULL JOIN recognised USING (customer_id, month, currency)
LEFT JOIN clean_billing_customers USING (customer_id)
