WITH raised AS (
    SELECT 'Invoice' AS document_type, invoice_id AS document_id, total_gbp AS amount, is_defect_flag
    FROM clean_billing_invoices
    UNION ALL SELECT 'Payment', payment_id, payment_amount_gbp, is_defect_flag FROM clean_billing_payments
    UNION ALL SELECT 'VendorInvoice', vendor_invoice_id, total_gbp, is_defect_flag FROM clean_vendor_invoices
    UNION ALL SELECT 'VendorPayment', vendor_payment_id, payment_amount_gbp, is_defect_flag FROM clean_vendor_payments
), booked AS (
    SELECT source_document_type AS document_type, coalesce(source_document_id, 'UNASSIGNED') AS document_id,
        count(*) AS lines, count(DISTINCT journal_id) AS journals, bool_or(is_reversal) AS is_reversed,
        sum(CASE
            WHEN source_document_type = 'Invoice' AND account_code = '1100' THEN debit_gbp - credit_gbp
            WHEN source_document_type = 'Payment' AND account_code IN ('1010', '1020', '1030', '1040')
                THEN debit_gbp - credit_gbp
            WHEN source_document_type = 'VendorInvoice' AND account_code = '2300' THEN credit_gbp - debit_gbp
            WHEN source_document_type = 'VendorPayment' AND account_code = '2300' THEN debit_gbp - credit_gbp
        END) AS net
    FROM clean_gl_journal_lines
    WHERE source_document_type IN ('Invoice', 'Payment', 'VendorInvoice', 'VendorPayment')
    GROUP BY 1, 2
)
SELECT document_type, document_id, coalesce(lines, 0) AS line_count, coalesce(journals, 0) AS journal_count,
    coalesce(amount, 0) AS document_gbp, coalesce(net, 0) AS ledger_gbp, ledger_gbp - document_gbp AS variance_gbp,
    CASE WHEN amount IS NULL THEN 'No Document' WHEN lines IS NULL THEN 'Not Posted'
        WHEN abs(variance_gbp) <= 0.01 THEN 'Matched' WHEN is_reversed THEN 'Reversed' ELSE 'Amount Differs'
    END AS status,
    coalesce(is_defect_flag, false) AS is_defect
FROM raised FULL JOIN booked USING (document_type, document_id)
