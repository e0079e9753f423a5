SELECT journal_line_id, md5(journal_line_id) AS gl_actual_hk, md5(account_code) AS account_hk,
    md5(customer_id) AS customer_hk, md5(vendor_id) AS vendor_hk,
    md5(coalesce(journal_date::text, 'UNASSIGNED')) AS date_hk,
    journal_id, journal_date, posting_period, account_code, currency,
    debit_local - credit_local AS net_local, debit_gbp - credit_gbp AS net_gbp,
    customer_id <> 'UNASSIGNED' AS has_customer, vendor_id <> 'UNASSIGNED' AS has_vendor,
    is_reversal, is_defect_flag AS is_defect
FROM clean_gl_journal_lines
