WITH judged AS (
    SELECT billed_month AS month, l.currency, round(sum(recognised_gbp) - line_amount_gbp, 2) AS variance
    FROM billed_lines l JOIN revenue_recognition_schedule USING (invoice_line_id)
    GROUP BY invoice_line_id, billed_month, l.currency, line_amount_gbp
), covered AS (
    SELECT month, currency, count(*) AS lines, count(*) FILTER (abs(variance) > 0.01) AS wrong, sum(variance) AS gap
    FROM judged GROUP BY ALL
), released AS (
    SELECT month, currency, sum(recognised_local) AS due_local, sum(recognised_gbp) AS due_gbp
    FROM revenue_recognition_schedule GROUP BY ALL
)
SELECT month, currency, coalesce(lines, 0) AS scheduled_lines, coalesce(wrong, 0) AS variance_lines,
    coalesce(gap, 0) AS recognition_variance_gbp,
    coalesce(due_local, 0) AS schedule_local, coalesce(due_gbp, 0) AS schedule_gbp,
    coalesce(own.recognised_local, 0) AS ledger_local, coalesce(pounds.recognised_gbp, 0) AS ledger_gbp,
    CASE WHEN month <= DATE '2026-06-01' THEN round(schedule_local - ledger_local, 2) END AS tieout_variance_local,
    CASE WHEN month <= DATE '2026-06-01' THEN round(schedule_gbp - ledger_gbp, 2) END AS tieout_variance_gbp,
    coalesce(own.rollforward_variance, 0) AS rollforward_variance_local,
    coalesce(pounds.rollforward_variance, 0) AS rollforward_variance_gbp,
    coalesce(own.continuity_variance, 0) AS continuity_variance_local,
    coalesce(pounds.continuity_variance, 0) AS continuity_variance_gbp,
    variance_lines > 0 OR greatest(
        abs(tieout_variance_local), abs(tieout_variance_gbp), abs(rollforward_variance_local),
        abs(rollforward_variance_gbp), abs(continuity_variance_local), abs(continuity_variance_gbp)
    ) > 0.01 AS has_exception
FROM covered
FULL JOIN released USING (month, currency)
FULL JOIN mart_deferred_revenue_control pounds USING (month, currency)
FULL JOIN deferred_revenue_local_control own USING (month, currency)
