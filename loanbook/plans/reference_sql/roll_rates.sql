SELECT b.snapshot_month, a.dpd_bucket AS from_bucket, b.dpd_bucket AS to_bucket, count(*) AS loan_count,
       sum(a.principal_balance) AS opening_balance,
       round(CAST(count(*) * 100 AS DECIMAL(18,6)) / sum(count(*)) OVER (PARTITION BY b.snapshot_month, a.dpd_bucket), 2) AS roll_pct
FROM stg_snapshots a JOIN stg_snapshots b ON a.loan_id = b.loan_id AND b.month_no = a.month_no + 1
GROUP BY b.snapshot_month, a.dpd_bucket, b.dpd_bucket
