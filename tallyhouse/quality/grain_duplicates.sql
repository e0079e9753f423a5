WITH keyed(grain, id, parts) AS (
    SELECT 'event_sequence', event_id, [subscription_id, event_sequence::text] FROM clean_subscription_events
    UNION ALL SELECT 'active_subscription', subscription_id, [customer_id, product_id]
    FROM clean_billing_subscriptions WHERE contract_status = 'Active'
    UNION ALL SELECT 'budget_line', budget_line_id,
        [budget_version_code, strftime(posting_period, '%Y-%m'), department_id, account_code, currency, planning_driver]
    FROM clean_budget_lines
)
SELECT grain, min(id) AS first_id, array_to_string(parts, '|') AS grain_key, count(*) AS row_count, max(id) AS last_id
FROM keyed WHERE list_count(parts) = len(parts) GROUP BY grain, parts HAVING row_count > 1
