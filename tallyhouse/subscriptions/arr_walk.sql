WITH live AS (
    SELECT * FROM mart_arr_movement WHERE year(month) = 2026 QUALIFY sum(active_arr) OVER (PARTITION BY month) > 0
), scoped AS (
    SELECT false AS is_company, * FROM live
    UNION ALL SELECT true, * REPLACE ('ALL' AS region_id) FROM live
), walked AS (
    SELECT is_company, region_id,
        sum(if(month = (SELECT min(month) FROM live), beginning_arr, 0)) AS opening_arr,
        sum(COLUMNS('^(new|expansion|price_increase|contraction|churn|pause|renewal)_arr$')),
        sum(if(month = (SELECT max(month) FROM live), ending_arr, 0)) AS closing_arr,
        sum(if(month = (SELECT max(month) FROM live), active_arr, 0)) AS active_arr
    FROM scoped GROUP BY is_company, region_id
)
SELECT *, closing_arr - opening_arr - new_arr - expansion_arr - price_increase_arr - renewal_arr
    + contraction_arr + churn_arr + pause_arr AS unexplained_arr
FROM walked
