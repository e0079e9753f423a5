WITH dated AS (
    SELECT *, CASE WHEN year(journal_date) BETWEEN 2018 AND 2027 THEN journal_date END AS booked,
        year(booked) + (month(booked) >= 4)::int AS fiscal_year,
        if(month(booked) >= 4, month(booked) - 3, month(booked) + 9) AS fiscal_month
    FROM clean_gl_journal_lines
), periods AS (
    SELECT coalesce(printf('FY%d-M%02d', fiscal_year, fiscal_month), 'Unassigned') AS fiscal_period, account_code,
        fiscal_year, (fiscal_month + 2) // 3 AS fiscal_quarter, count(*) AS line_count,
        count(*) FILTER (isodow(booked) > 5) AS weekend_lines,
        count(*) FILTER (day(booked + 1) = 1) AS month_end_lines, sum(debit_gbp - credit_gbp) AS net_gbp
    FROM dated GROUP BY ALL
)
SELECT *, sum(net_gbp) OVER (PARTITION BY account_code, fiscal_year ORDER BY fiscal_period) AS year_to_date_gbp
FROM periods
