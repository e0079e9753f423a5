WITH postable AS (
    SELECT * FROM vendor_lines
    WHERE posting_date IS NOT NULL AND currency IN ('GBP', 'USD', 'EUR', 'SGD') AND total_local > 0 AND total_gbp > 0
), entries(invoice, journal_date, currency, account_code, source_id, dc_indicator, amount_local, amount_gbp) AS (
    SELECT vendor_invoice_id, posting_date, currency, '2300', vendor_invoice_id, 'C', total_local, total_gbp
    FROM postable WHERE line_number = 1
    UNION ALL SELECT vendor_invoice_id, posting_date, currency, account_code, vendor_invoice_id || '-' || line_number,
        'D',
        line_amount_local + if(line_number = count(*) OVER bill, total_local - sum(line_amount_local) OVER bill, 0),
        line_amount_gbp + if(line_number = count(*) OVER bill, total_gbp - sum(line_amount_gbp) OVER bill, 0)
    FROM postable WINDOW bill AS (PARTITION BY vendor_invoice_id)
)
SELECT 'GL-VINV-' || invoice AS journal_id, * EXCLUDE (invoice)
FROM entries
WHERE amount_local <> 0 OR amount_gbp <> 0
QUALIFY min(least(amount_local, amount_gbp)) OVER (PARTITION BY invoice) >= 0
