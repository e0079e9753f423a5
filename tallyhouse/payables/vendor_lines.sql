SELECT * EXCLUDE (invoice_lines), unnest(invoice_lines, recursive := true),
    generate_subscripts(invoice_lines, 1) AS line_number
FROM clean_vendor_invoices
