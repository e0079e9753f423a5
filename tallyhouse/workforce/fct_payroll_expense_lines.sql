SELECT month, department_id, currency, component, md5(department_id) AS department_hk, '6100' AS account_code,
    count(DISTINCT employee_id) AS employee_count, sum(amount_local) AS debit_local, sum(amount_gbp) AS debit_gbp
FROM fct_employee_compensation GROUP BY ALL
