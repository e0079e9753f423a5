WITH months AS (
    SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-12-01', INTERVAL 1 MONTH))::date AS month
), shown AS (
    SELECT month, coalesce(COLUMNS(* EXCLUDE (month)), 0) FROM (
        SELECT * FROM months
        LEFT JOIN (SELECT month, sum(active_arr) AS active_arr FROM mart_arr_movement GROUP BY ALL) USING (month)
        LEFT JOIN (SELECT month, active_mrr, active_customers FROM mrr_movement WHERE scope = 'Company Total')
            USING (month)
        LEFT JOIN (SELECT month, sum(COLUMNS('recognised_actual_gbp')) FROM mart_revenue_waterfall GROUP BY ALL)
            USING (month)
        LEFT JOIN (
            SELECT month, sum(COLUMNS('open_exposure_gbp|over_applied_gbp|overdue_count'))
            FROM mart_customer_collections GROUP BY ALL) USING (month)
        LEFT JOIN (SELECT month, sum(COLUMNS('disputed_count')) FROM disputes_and_write_offs GROUP BY ALL) USING (month)
        LEFT JOIN (SELECT month, sum(COLUMNS('open_ap_gbp|duplicate_gbp')) FROM mart_ap_working_capital GROUP BY ALL)
            USING (month)
        LEFT JOIN (
            SELECT month, sum(exception_count) AS exception_count,
                count(DISTINCT regexp_replace(control_key, '^(o2c|saas)_.*', '\1')) FILTER (exception_count > 0)
                    AS flagged_domains
            FROM control_history GROUP BY ALL) USING (month))
)
SELECT *, flagged_domains > 0 AS has_control_issue,
    month IS NOT DISTINCT FROM (SELECT max(month) FROM shown WHERE active_arr > 0) AS is_latest_saas,
    month IS NOT DISTINCT FROM (SELECT max(month) FROM shown WHERE recognised_actual_gbp > 0) AS is_latest_revenue,
    month IS NOT DISTINCT FROM (SELECT max(month) FROM shown WHERE open_exposure_gbp > 0 OR open_ap_gbp > 0)
        AS is_latest_working_capital
FROM shown
