WITH raised AS (
    SELECT 'Invoice' AS document_type, invoice_id AS document_id, invoice_date AS document_date,
        customer_id AS party_id, round(total_gbp, 2) AS amount_gbp
    FROM clean_billing_invoices
    UNION ALL SELECT 'Payment', payment_id, payment_date, customer_id, round(payment_amount_gbp, 2)
    FROM clean_billing_payments
    UNION ALL SELECT 'VendorInvoice', vendor_invoice_id, posting_date, vendor_id, round(total_gbp, 2)
    FROM clean_vendor_invoices
    UNION ALL SELECT 'VendorPayment', vendor_payment_id, payment_date, vendor_id, round(payment_amount_gbp, 2)
    FROM clean_vendor_payments
), booked AS (
    SELECT source_document_type AS document_type, coalesce(source_document_id, 'UNASSIGNED') AS document_id, journal_id,
        min(journal_date) AS journal_date,
        coalesce(max(nullif(if(source_document_type LIKE 'Vendor%', vendor_id, customer_id), 'UNASSIGNED')),
            'UNASSIGNED') AS party_id,
        round(sum(CASE
            WHEN source_document_type = 'Invoice' AND account_code = '1100' THEN debit_gbp - credit_gbp
            WHEN source_document_type = 'Payment' AND account_code IN ('1010', '1020', '1030', '1040')
                THEN debit_gbp - credit_gbp
            WHEN source_document_type = 'VendorInvoice' AND account_code = '2300' THEN credit_gbp - debit_gbp
            WHEN source_document_type = 'VendorPayment' AND account_code = '2300' THEN debit_gbp - credit_gbp
            ELSE 0
        END), 2) AS amount_gbp
    FROM clean_gl_journal_lines GROUP BY 1, 2, 3
), named AS (
    SELECT document_type, journal_id, min(document_id) AS own_id, min(document_date) AS own_date
    FROM booked JOIN raised USING (document_type, document_id) GROUP BY ALL HAVING count(*) = 1
), unknown AS (
    SELECT booked.*, own_id, own_date
    FROM booked JOIN document_ledger_reconciliation USING (document_type, document_id)
    LEFT JOIN named USING (document_type, journal_id)
    WHERE status = 'No Document'
), strays AS MATERIALIZED (
    SELECT * EXCLUDE (document_id), document_id AS booked_as, count(*) OVER alike AS like_journals,
        row_number() OVER (alike ORDER BY journal_date NULLS LAST, journal_id NULLS FIRST, document_id) AS journal,
        journal - rank() OVER (alike ORDER BY journal_date NULLS LAST) AS place_in_day
    FROM unknown WHERE own_id IS NULL
    WINDOW alike AS (PARTITION BY document_type, party_id, amount_gbp)
), unposted AS (
    SELECT raised.*, row_number() OVER (
        PARTITION BY document_type, party_id, amount_gbp, document_date ORDER BY document_id) - 1 AS place_in_day
    FROM raised JOIN document_ledger_reconciliation USING (document_type, document_id)
    WHERE status = 'Not Posted' AND party_id <> 'UNASSIGNED'
), same_day AS (
    SELECT document_type, party_id, amount_gbp, journal, document_id, document_date
    FROM strays JOIN unposted USING (document_type, party_id, amount_gbp, place_in_day)
    WHERE journal_date = document_date
), journals_left AS (
    SELECT *, row_number() OVER (PARTITION BY document_type, party_id, amount_gbp ORDER BY journal) AS turn
    FROM strays ANTI JOIN same_day USING (document_type, party_id, amount_gbp, journal)
), documents_left AS (
    SELECT *, row_number() OVER (
        PARTITION BY document_type, party_id, amount_gbp ORDER BY document_date NULLS LAST, document_id) AS turn
    FROM unposted ANTI JOIN same_day USING (document_type, document_id)
), pairs AS (
    SELECT * FROM same_day
    UNION ALL SELECT document_type, party_id, amount_gbp, journal, document_id, document_date
    FROM journals_left JOIN documents_left USING (document_type, party_id, amount_gbp, turn)
), candidates AS (
    SELECT document_type, party_id, amount_gbp, count(*) AS found FROM unposted GROUP BY ALL
)
SELECT document_type, booked_as, journal_id, journal_date, party_id, amount_gbp, document_id, document_date,
    like_journals, coalesce(found, 0) AS like_documents,
    CASE WHEN document_id IS NULL THEN 'Unmatched' WHEN journal_date = document_date THEN 'Same Day'
        WHEN like_journals = 1 AND like_documents = 1 THEN 'Only Candidate' ELSE 'By Date Order' END AS status
FROM strays
LEFT JOIN pairs USING (document_type, party_id, amount_gbp, journal)
LEFT JOIN candidates USING (document_type, party_id, amount_gbp)
UNION ALL
SELECT document_type, document_id, journal_id, journal_date, party_id, amount_gbp, own_id, own_date, NULL, NULL,
    'Same Journal'
FROM unknown WHERE own_id IS NOT NULL
