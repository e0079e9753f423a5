SELECT department_id, md5(department_id) AS department_hk,
    (SELECT coalesce(min(functional_group), 'Unknown') FROM clean_hr_employees WHERE department_id = d.department_id)
        AS functional_group,
    CASE WHEN regexp_matches(department_id, 'sales|marketing|gtm', 'i') THEN 'SALES_MARKETING'
        WHEN regexp_matches(department_id, 'product|engineering|r&d|research', 'i') THEN 'PRODUCT_ENGINEERING'
        WHEN regexp_matches(department_id, 'customer|success|support', 'i') THEN 'CUSTOMER_SUCCESS'
        WHEN regexp_matches(department_id, 'finance|people|hr|legal|admin|g&a|general', 'i') THEN 'G_AND_A'
        ELSE 'UNKNOWN' END AS business_unit,
    (SELECT count(*) FROM clean_hr_employees WHERE department_id = d.department_id) AS employee_rows,
    (SELECT count(*) FROM clean_budget_lines WHERE department_id = d.department_id) AS budget_rows
FROM (SELECT department_id FROM clean_hr_employees UNION SELECT department_id FROM clean_budget_lines
    UNION SELECT 'UNASSIGNED') d
