WITH applied AS (
    SELECT * FROM clean_payment_allocations
    WHERE NOT is_defect_flag AND allocated_amount_local > 0 AND allocated_amount_gbp > 0
), postable AS (
    SELECT *, payment_amount_local - coalesce(used_local, 0) AS rest_local,
        payment_amount_gbp - coalesce(used_gbp, 0) AS rest_gbp
    FROM clean_billing_payments JOIN cash_accounts USING (currency)
    LEFT JOIN (SELECT payment_id, sum(allocated_amount_local) AS used_local, sum(allocated_amount_gbp) AS used_gbp
        FROM applied GROUP BY ALL) USING (payment_id)
    WHERE NOT is_defect_flag AND payment_date IS NOT NULL AND payment_amount_local > 0 AND payment_amount_gbp > 0
        AND rest_local >= -0.01 AND rest_gbp >= -0.01
), entries(payment_id, account_code, source_id, dc_indicator, amount_local, amount_gbp) AS (
    SELECT payment_id, cash_account, payment_id, 'D', payment_amount_local, payment_amount_gbp FROM postable
    UNION ALL SELECT payment_id, '1100', allocation_id, 'C', allocated_amount_local, allocated_amount_gbp FROM applied
    UNION ALL SELECT payment_id, '2200', payment_id, 'C', greatest(rest_local, 0), greatest(rest_gbp, 0) FROM postable
    WHERE rest_local > 0 OR rest_gbp > 0
)
SELECT 'GL-PAY-' || payment_id AS journal_id, payment_date AS journal_date, currency, entries.* EXCLUDE (payment_id)
FROM entries JOIN postable USING (payment_id)
