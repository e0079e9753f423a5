SELECT vendor_invoice_id, line_number, vendor_id, invoice_date, currency, account_code, expense_category,
    line_amount_gbp, count(*) OVER invoice AS line_count, sum(line_amount_gbp) OVER invoice AS lines_total_gbp,
    round(lines_total_gbp - subtotal_gbp, 2) AS subtotal_variance_gbp,
    (service_period_end < service_period_start) IS TRUE AS invalid_service_period, is_defect_flag AS header_defect
FROM vendor_lines WINDOW invoice AS (PARTITION BY vendor_invoice_id)
