SELECT entry_month AS month, account_code, currency, count(*) AS entry_count,
    count(DISTINCT journal_id) AS journal_count,
    sum(if(dc_indicator = 'D', amount_local, 0)) AS debit_local,
    sum(if(dc_indicator = 'C', amount_local, 0)) AS credit_local,
    sum(if(dc_indicator = 'D', amount_gbp, 0)) AS debit_gbp, sum(if(dc_indicator = 'C', amount_gbp, 0)) AS credit_gbp
FROM journal_entries GROUP BY ALL
