SELECT vendor_id, md5(vendor_id) AS vendor_hk,
    (SELECT vendor_name FROM clean_vendor_invoices WHERE vendor_id = v.vendor_id AND vendor_name IS NOT NULL
        GROUP BY vendor_name ORDER BY count(*) DESC, vendor_name LIMIT 1) AS vendor_name,
    (SELECT count(*) FROM clean_vendor_invoices WHERE vendor_id = v.vendor_id) AS invoice_rows,
    (SELECT count(*) FROM vendor_lines WHERE vendor_id = v.vendor_id) AS line_rows,
    (SELECT count(*) FROM clean_vendor_payments WHERE vendor_id = v.vendor_id) AS payment_rows,
    (SELECT count(*) FROM fct_ap_ageing_snapshot WHERE vendor_id = v.vendor_id) AS ageing_rows
FROM (SELECT DISTINCT vendor_id FROM clean_vendor_invoices WHERE vendor_id <> 'UNASSIGNED') v
UNION ALL SELECT 'UNASSIGNED', md5('UNASSIGNED'), 'Unassigned Vendor', 0, 0, 0, 0
