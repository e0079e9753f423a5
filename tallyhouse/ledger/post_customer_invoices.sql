WITH postable AS (
    SELECT * FROM clean_billing_invoices
    WHERE invoice_date IS NOT NULL AND currency IN ('GBP', 'USD', 'EUR', 'SGD') AND NOT is_defect_flag
        AND total_local > 0 AND total_local = subtotal_local + tax_amount_local
        AND total_gbp > 0 AND total_gbp = subtotal_gbp + tax_amount_gbp
        AND invoice_id IN (SELECT invoice_id FROM clean_billing_invoice_lines
        GROUP BY ALL HAVING NOT bool_or(is_defect_flag))
), entries(invoice_id, account_code, source_id, dc_indicator, amount_local, amount_gbp) AS (
    SELECT invoice_id, '1100', invoice_id, 'D', total_local, total_gbp FROM postable
    UNION ALL SELECT invoice_id, '2500', invoice_id, 'C', tax_amount_local, tax_amount_gbp FROM postable
    UNION ALL SELECT invoice_id, '2100', invoice_line_id, 'C',
        line_amount_local + if(invoice_line_id = max(invoice_line_id) OVER invoice,
            subtotal_local - sum(line_amount_local) OVER invoice, 0),
        line_amount_gbp + if(invoice_line_id = max(invoice_line_id) OVER invoice,
            subtotal_gbp - sum(line_amount_gbp) OVER invoice, 0)
    FROM postable JOIN clean_billing_invoice_lines USING (invoice_id) WINDOW invoice AS (PARTITION BY invoice_id)
)
SELECT 'GL-INV-' || invoice_id AS journal_id, invoice_date AS journal_date, currency, entries.* EXCLUDE (invoice_id)
FROM entries JOIN postable USING (invoice_id)
WHERE amount_local <> 0 OR amount_gbp <> 0
QUALIFY min(least(amount_local, amount_gbp)) OVER (PARTITION BY invoice_id) >= 0
