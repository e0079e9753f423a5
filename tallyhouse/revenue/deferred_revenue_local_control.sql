WITH lines AS (
    SELECT *, credit_local - debit_local AS net FROM clean_gl_journal_lines
    WHERE account_code = '2100' AND posting_period IS NOT NULL AND journal_date IS NOT NULL
), reported AS (
    SELECT currency, month,
        sum(if(journal_date < month, net, 0)) AS opening_local,
        sum(if(posting_period = month AND source_document_type = 'Invoice', net, 0)) AS billings_local,
        sum(if(posting_period = month AND source_document_type = 'RevenueRecognition', -net, 0)) AS recognised_local,
        sum(if(posting_period <= month, net, 0)) AS closing_local,
        string_agg(DISTINCT defect_type, ', ' ORDER BY defect_type) FILTER (posting_period = month) AS defect_types
    FROM (SELECT DISTINCT currency, posting_period AS month FROM lines) JOIN lines USING (currency)
    GROUP BY ALL
)
SELECT *, round(opening_local + billings_local - recognised_local - closing_local, 2) AS rollforward_variance,
    coalesce(round(opening_local - lag(closing_local) OVER (PARTITION BY currency ORDER BY month), 2), 0)
        AS continuity_variance,
    abs(rollforward_variance) > 0.01 OR abs(continuity_variance) > 0.01 AS has_exception
FROM reported
