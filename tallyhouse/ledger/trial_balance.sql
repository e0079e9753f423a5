SELECT month, account_code, currency,
    sum(if(posting_period < month, debit_local - credit_local, 0)) AS opening_local,
    sum(if(posting_period = month, debit_local, 0)) AS debits_local,
    sum(if(posting_period = month, credit_local, 0)) AS credits_local,
    sum(if(posting_period <= month, debit_local - credit_local, 0)) AS closing_local,
    sum(if(posting_period < month, debit_gbp - credit_gbp, 0)) AS opening_gbp,
    sum(if(posting_period = month, debit_gbp, 0)) AS debits_gbp,
    sum(if(posting_period = month, credit_gbp, 0)) AS credits_gbp,
    sum(if(posting_period <= month, debit_gbp - credit_gbp, 0)) AS closing_gbp,
    count(*) FILTER (posting_period = month AND is_defect_flag) > 0 AS has_defect,
    string_agg(DISTINCT defect_type, ' | ' ORDER BY defect_type) FILTER (posting_period = month) AS defect_types
FROM (SELECT * FROM currency_months, (SELECT DISTINCT account_code FROM posted_lines))
LEFT JOIN posted_lines USING (account_code, currency)
GROUP BY ALL
