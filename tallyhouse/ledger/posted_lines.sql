SELECT posting_period, account_code, account_class, currency, is_defect_flag, defect_type,
    sum(COLUMNS('^(debit|credit)_'))
FROM clean_gl_journal_lines WHERE posting_period IS NOT NULL GROUP BY ALL
