SELECT invoice_id, count(invoice_line_id) AS line_count, subtotal_gbp, sum(line_amount_gbp) AS lines_gbp,
    subtotal_local - sum(line_amount_local) AS variance_local, subtotal_gbp - lines_gbp AS variance_gbp
FROM clean_billing_invoices i LEFT JOIN clean_billing_invoice_lines l USING (invoice_id)
GROUP BY invoice_id, subtotal_local, subtotal_gbp
HAVING count(*) FILTER (i.is_defect_flag OR l.is_defect_flag) = 0
    AND (line_count = 0 OR abs(variance_local) > 0.01 OR abs(variance_gbp) > 0.01)
