WITH treated AS (
    SELECT *, CASE WHEN control_key IN ('financial_performance_defects',
        'deferred_revenue_control_exceptions') THEN 'block'
        WHEN control_key IN ('ap_control_exceptions', 'workforce_control_issues', 'saas_arr_control_issues',
            'saas_retention_control_issues') THEN 'accept' ELSE 'review' END AS treatment
    FROM control_history
)
SELECT month, sum(if(treatment = 'block', exception_count, 0))::bigint AS blocking_count,
    sum(if(treatment = 'accept', exception_count, 0))::bigint AS accepted_count,
    sum(if(treatment = 'review', exception_count, 0))::bigint AS review_count,
    string_agg(control_key, '; ' ORDER BY control_key) FILTER (treatment = 'block' AND exception_count > 0)
        AS blocking_controls,
    string_agg(control_key, '; ' ORDER BY control_key) FILTER (treatment = 'review' AND exception_count > 0)
        AS review_controls,
    CASE WHEN blocking_count > 0 THEN 'Blocked' WHEN review_count > 0 THEN 'Usable with review'
        WHEN accepted_count > 0 THEN 'Accepted limitation' ELSE 'Ready' END AS readiness_status
FROM treated GROUP BY month
