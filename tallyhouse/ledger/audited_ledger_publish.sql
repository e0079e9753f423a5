WITH judged AS (
    SELECT DISTINCT *,
        journal_id || posting_period || account_code || currency || dc_indicator
            || (debit_local + credit_local + debit_gbp + credit_gbp) IS NULL AS has_null,
        dc_indicator NOT IN ('D', 'C') OR currency NOT IN ('GBP', 'USD', 'EUR', 'SGD')
            OR account_class NOT IN ('Asset', 'Liability', 'Equity', 'Revenue', 'Expense') AS is_unaccepted,
        CASE dc_indicator WHEN 'D' THEN credit_gbp WHEN 'C' THEN debit_gbp END <> 0 AS is_wrong_side
    FROM typed_gl_journal_lines
)
SELECT coalesce(strftime(posting_period, '%Y-%m'), 'UNDATED') AS period, count(*) AS row_count,
    coalesce(sum(debit_gbp), 0) AS debits_gbp, coalesce(sum(credit_gbp), 0) AS credits_gbp,
    count(*) FILTER (has_null) AS null_rows, count(*) FILTER (is_unaccepted) AS unaccepted_rows,
    count(*) FILTER (is_wrong_side) AS wrong_side_rows,
    count(*) FILTER (has_null OR is_unaccepted OR is_wrong_side) AS failing_rows,
    if(failing_rows = 0, 'PUBLISHED', 'REFUSED') AS status, if(failing_rows = 0, row_count, 0) AS published_rows
FROM judged
GROUP BY 1
