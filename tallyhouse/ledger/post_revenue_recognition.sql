SELECT 'GL-REV-' || invoice_line_id || '-' || strftime(month, '%Y-%m') AS journal_id,
    unnest(['2100', if(line_type = 'Legacy Subscription', '4110', '4100')]) AS account_code,
    invoice_line_id AS source_id, month AS journal_date, s.currency, unnest(['D', 'C']) AS dc_indicator,
    recognised_local AS amount_local, recognised_gbp AS amount_gbp
FROM revenue_recognition_schedule s JOIN clean_billing_invoice_lines USING (invoice_line_id)
WHERE s.currency IN ('GBP', 'USD', 'EUR', 'SGD')
    AND least(recognised_local, recognised_gbp) >= 0 AND greatest(recognised_local, recognised_gbp) > 0
