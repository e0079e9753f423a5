SELECT employee_id, md5(employee_id) AS employee_hk, md5(department_id) AS department_hk, md5(region_id) AS region_hk,
    md5(coalesce(manager_employee_id, 'UNASSIGNED')) AS manager_hk, employee_name, hire_date, termination_date,
    (employment_status = 'Active' AND active_flag) IS TRUE AS is_active,
    (employment_status = 'Terminated' OR termination_date IS NOT NULL) IS TRUE AS is_terminated,
    termination_date IS NOT NULL AND active_flag AS is_ghost,
    (SELECT count(*) FROM fct_headcount_snapshot WHERE employee_id = e.employee_id) AS snapshot_rows
FROM clean_hr_employees e
UNION ALL
SELECT 'UNASSIGNED', md5('UNASSIGNED'), md5('UNASSIGNED'), md5('UNASSIGNED'), md5('UNASSIGNED'),
    'Unassigned Employee', NULL, NULL, false, false, false, 0
