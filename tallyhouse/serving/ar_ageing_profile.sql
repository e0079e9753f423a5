SELECT snapshot_date, currency, bucket, count(*) AS invoice_count, sum(open_local) AS open_local,
    sum(open_gbp) AS open_gbp
FROM ar_ageing_snapshots WHERE abs(open_gbp) > 0.05 GROUP BY ALL
