SELECT budget_line_id, md5(budget_version_code) AS version_hk, md5(department_id) AS department_hk,
    md5(account_code) AS account_hk, md5(coalesce(posting_period::text, 'UNASSIGNED')) AS date_hk,
    posting_period AS month, fiscal_year, account_class, planning_driver, currency, budget_amount_local,
    budget_amount_gbp, is_locked_flag AS is_locked, is_defect_flag AS is_defect
FROM clean_budget_lines
