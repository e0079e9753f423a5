WITH RECURSIVE chains AS (
    SELECT employee_id, if(manager_employee_id IS NULL, 'ROOTED', 'ORPHANED') AS status, [employee_id] AS path
    FROM clean_hr_employees
    WHERE manager_employee_id IS NULL OR manager_employee_id NOT IN (SELECT employee_id FROM clean_hr_employees)
    UNION ALL
    SELECT e.employee_id, status, list_append(path, e.employee_id)
    FROM chains JOIN clean_hr_employees e ON e.manager_employee_id = chains.employee_id
), teams AS (
    SELECT head AS employee_id, count(*) FILTER (active_flag) AS team_size,
        sum(if(active_flag, base_salary_gbp, 0)) AS team_salary_gbp
    FROM (SELECT employee_id, unnest(path) AS head FROM chains) JOIN clean_hr_employees USING (employee_id)
    GROUP BY head
)
SELECT employee_id, coalesce(status, 'CYCLE') AS chain_status, path[1] AS top_employee_id, len(path) - 1 AS depth,
    team_size, team_salary_gbp
FROM clean_hr_employees LEFT JOIN chains USING (employee_id) LEFT JOIN teams USING (employee_id)
