SELECT month, sum(COLUMNS('^(spend|paid|duplicate|open_ap|overdue_ap)_gbp$')),
    count(*) FILTER (has_exception) AS exception_count
FROM mart_ap_working_capital
GROUP BY ALL
