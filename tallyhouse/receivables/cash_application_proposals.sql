WITH receipts AS (
    SELECT payment_id, customer_id, currency, payment_date, payment_amount_local - coalesce((
        SELECT sum(allocated_amount_local) FROM clean_payment_allocations a WHERE a.payment_id = p.payment_id
    ), 0) AS cash
    FROM fct_billing_payments p WHERE is_cash_realised
), invoices AS (
    SELECT invoice_id, customer_id, currency, due_date, total_local - coalesce((
        SELECT sum(allocated_amount_local) FROM clean_payment_allocations a WHERE a.invoice_id = i.invoice_id
    ), 0) AS debt
    FROM clean_billing_invoices i
    WHERE (lower(invoice_status) IN ('draft', 'void', 'voided', 'written off', 'disputed')) IS NOT TRUE
), paid AS (
    SELECT *, sum(cash) OVER (
        PARTITION BY customer_id, currency ORDER BY payment_date NULLS LAST, payment_id) AS cash_to
    FROM receipts WHERE cash > 0.01
), owed AS (
    SELECT *, sum(debt) OVER (
        PARTITION BY customer_id, currency ORDER BY due_date NULLS LAST, invoice_id) AS debt_to
    FROM invoices WHERE debt > 0.01
)
SELECT payment_id, invoice_id, customer_id, currency, payment_date, due_date,
    least(cash_to, debt_to) - greatest(cash_to - cash, debt_to - debt) AS applied_local,
    greatest(cash_to - debt_to, 0) AS still_unapplied_local, greatest(debt_to - cash_to, 0) AS still_open_local
FROM paid JOIN owed USING (customer_id, currency)
WHERE applied_local > 0 AND customer_id <> 'UNASSIGNED' AND currency <> 'UNKNOWN'
