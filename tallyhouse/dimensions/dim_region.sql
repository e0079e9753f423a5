SELECT region_id, md5(region_id) AS region_hk, coalesce(country, 'Unknown Region') AS region_name,
    coalesce(area, 'Unknown') AS operating_region, coalesce(money, 'UNKNOWN') AS currency,
    region_id = 'UK' AS is_home_market,
    (SELECT count(*) FROM clean_billing_customers c WHERE c.region_id = r.region_id) AS customer_rows,
    (SELECT count(*) FROM clean_hr_employees e WHERE e.region_id = r.region_id) AS employee_rows
FROM (SELECT region_id FROM clean_billing_customers UNION SELECT region_id FROM clean_hr_employees) r
LEFT JOIN (VALUES ('UK', 'United Kingdom', 'EMEA', 'GBP'), ('US', 'United States', 'Americas', 'USD'),
    ('DE', 'Germany', 'EMEA', 'EUR'), ('SG', 'Singapore', 'APAC', 'SGD')) markets(region_id, country, area, money)
    USING (region_id)
WHERE region_id <> 'UNASSIGNED'
UNION ALL SELECT 'UNASSIGNED', md5('UNASSIGNED'), 'Unassigned Region', 'Unassigned', 'UNASSIGNED', false, 0, 0
