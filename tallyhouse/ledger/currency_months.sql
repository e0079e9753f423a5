SELECT *
FROM (SELECT unnest(generate_series(min(posting_period), max(posting_period), INTERVAL 1 MONTH))::date AS month
    FROM posted_lines),
    (SELECT DISTINCT currency FROM posted_lines)
