WITH chart AS (
    SELECT account_code, min(account_name) AS account_name, min(account_class) AS account_class
    FROM (SELECT * FROM clean_gl_journal_lines UNION ALL BY NAME SELECT * FROM clean_budget_lines)
    WHERE account_code <> 'UNASSIGNED' GROUP BY ALL
)
SELECT *, md5(account_code) AS account_hk,
    coalesce(list_position(['Revenue', 'Expense', 'Asset', 'Liability', 'Equity'], account_class), 99) AS class_sort,
    CASE WHEN class_sort <= 2 THEN 'Income Statement' WHEN class_sort <= 5 THEN 'Balance Sheet' END AS statement
FROM chart
UNION ALL SELECT 'UNASSIGNED', 'Unassigned GL Account', 'Unassigned', md5('UNASSIGNED'), -1, 'Unassigned'
