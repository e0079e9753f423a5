-- Amounts are whole ten-thousandths, because DuckDB divides decimals as doubles.
WITH RECURSIVE ordered AS (
    SELECT *, lower(event_type) AS kind,
        row_number() OVER (PARTITION BY subscription_id ORDER BY event_date, coalesce(event_sequence, 0), event_id) AS n
    FROM clean_subscription_events
    WHERE subscription_id IS NOT NULL AND event_date IS NOT NULL
        AND kind IN ('new', 'renewal', 'expansion', 'contraction', 'price_increase', 'churn', 'pause')
), steps AS (
    SELECT subscription_id, n, kind, unnest(['local', 'gbp']) AS unit,
        (unnest([previous_mrr_local, previous_mrr_gbp])::decimal(38,4) * 10000)::hugeint AS stated_old,
        (unnest([new_mrr_local, new_mrr_gbp])::decimal(38,4) * 10000)::hugeint AS stated_new
    FROM ordered
), carried AS (
    SELECT DISTINCT subscription_id, unit, 0::bigint AS n, 0::hugeint AS opened, 0::hugeint AS mrr FROM steps
    UNION ALL
    SELECT s.subscription_id, s.unit, s.n, mrr,
        CASE WHEN kind = 'new' THEN stated_new WHEN kind IN ('churn', 'pause') THEN 0 WHEN kind = 'renewal' THEN mrr
            WHEN stated_old > 0 THEN sign(mrr * stated_new)
                * ((2 * abs(mrr * stated_new) + 100 * stated_old) // (200 * stated_old)) * 100
            ELSE sign(mrr) * ((abs(mrr) + 50) // 100) * 100 END
    FROM carried c JOIN steps s ON s.subscription_id = c.subscription_id AND s.unit = c.unit AND s.n = c.n + 1
)
SELECT event_id, subscription_id, n AS position, event_date, kind AS event_type,
    max(opened) FILTER (unit = 'local')::decimal(33,0) * 0.0001 AS previous_mrr_local,
    max(mrr) FILTER (unit = 'local')::decimal(33,0) * 0.0001 AS new_mrr_local,
    max(opened) FILTER (unit = 'gbp')::decimal(33,0) * 0.0001 AS previous_mrr_gbp,
    max(mrr) FILTER (unit = 'gbp')::decimal(33,0) * 0.0001 AS new_mrr_gbp,
    max(12 * (mrr - opened)) FILTER (unit = 'gbp')::decimal(33,0) * 0.0001 AS arr_delta_gbp
FROM ordered JOIN carried USING (subscription_id, n)
GROUP BY ALL
