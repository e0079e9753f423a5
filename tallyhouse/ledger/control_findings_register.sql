SELECT control_check, row_number() OVER (ORDER BY control_check) AS finding_number, count(*) AS failed_rows,
    min(period) AS first_period, max(period) AS latest_period,
    string_agg(DISTINCT currency, ' | ' ORDER BY currency) AS currencies, count(DISTINCT currency) AS currency_count,
    max(abs(variance_gbp)) AS largest_variance_gbp,
    first(abs(variance_gbp) ORDER BY period DESC, abs(variance_gbp) DESC) AS latest_variance_gbp,
    CASE WHEN largest_variance_gbp >= 1000000 OR control_check IN (
            'BALANCE_SHEET_EQUATION_CHECK', 'TRIAL_BALANCE_GBP_ZERO_CHECK', 'GL_JOURNAL_BALANCE_CHECK') THEN 'High'
        WHEN largest_variance_gbp >= 100000 THEN 'Medium' ELSE 'Low' END AS risk_rating
FROM financial_controls WHERE status = 'FAIL' GROUP BY control_check
