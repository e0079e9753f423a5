SELECT vendor_id, invoice_number, currency, total_gbp, count(*) AS invoice_count,
    count(*) FILTER (defect_type = 'DUPLICATE_VENDOR_INVOICE') AS flagged_count,
    flagged_count = invoice_count AS is_fully_flagged, min(vendor_invoice_id) AS first_invoice_id,
    sum(total_gbp) - total_gbp AS exposure_gbp
FROM (SELECT * REPLACE (round(total_gbp, 2) AS total_gbp) FROM clean_vendor_invoices WHERE invoice_number IS NOT NULL)
GROUP BY vendor_id, invoice_number, currency, total_gbp
HAVING invoice_count > 1
