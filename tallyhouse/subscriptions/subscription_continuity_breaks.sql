SELECT event_id, subscription_id, lag(event_id) OVER history AS prior_event_id, event_date,
    round(previous_arr_local - lag(new_arr_local) OVER history, 2) AS variance_local,
    round(previous_arr_gbp - lag(new_arr_gbp) OVER history, 2) AS variance_gbp,
    NOT is_defect_flag AND NOT lag(is_defect_flag) OVER history AS is_clean_break
FROM clean_subscription_events
WHERE subscription_id IS NOT NULL AND event_date IS NOT NULL
WINDOW history AS (PARTITION BY subscription_id ORDER BY event_date, event_sequence NULLS FIRST, event_id)
QUALIFY abs(variance_local) > 0.01 OR abs(variance_gbp) > 0.01
