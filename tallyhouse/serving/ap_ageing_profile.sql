SELECT currency, sum(open_gbp) AS open_ap_gbp, sum(if(days_past_due > 0, open_gbp, 0)) AS overdue_ap_gbp,
    sum(if(days_past_due <= 0, open_gbp, 0)) AS current_gbp,
    sum(if(days_past_due BETWEEN 1 AND 30, open_gbp, 0)) AS days_1_30_gbp,
    sum(if(days_past_due BETWEEN 31 AND 60, open_gbp, 0)) AS days_31_60_gbp,
    sum(if(days_past_due BETWEEN 61 AND 90, open_gbp, 0)) AS days_61_90_gbp,
    sum(if(days_past_due > 90, open_gbp, 0)) AS days_91_plus_gbp,
    sum(if(days_past_due IS NULL, open_gbp, 0)) AS unknown_gbp, max(days_past_due) AS max_days_past_due
FROM fct_ap_ageing_snapshot GROUP BY ALL
