SELECT 'GL-VPMT-' || vendor_payment_id AS journal_id, unnest(['2300', cash_account]) AS account_code,
    vendor_payment_id AS source_id, payment_date AS journal_date, currency, unnest(['D', 'C']) AS dc_indicator,
    payment_amount_local AS amount_local, payment_amount_gbp AS amount_gbp
FROM clean_vendor_payments JOIN cash_accounts USING (currency)
WHERE lower(payment_status) = 'cleared' AND payment_date IS NOT NULL
    AND payment_amount_local > 0 AND payment_amount_gbp > 0
