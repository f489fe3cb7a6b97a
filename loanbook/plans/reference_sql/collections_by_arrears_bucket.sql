SELECT strftime(payment_date, '%Y-%m') AS collection_month, coalesce(bucket, 'NONE') AS dpd_bucket,
       count(*) AS payment_count, count(DISTINCT loan_id) AS loan_count, sum(payment_amount) AS total_collected
FROM (SELECT p.payment_date, p.payment_amount, i.loan_id,
             (SELECT max_by(s.dpd_bucket, s.snapshot_date) FROM stg_snapshots s
              WHERE s.loan_id = i.loan_id AND s.snapshot_date < p.payment_date) AS bucket
      FROM stg_payments p JOIN stg_installments i ON p.installment_id = i.installment_id
      WHERE NOT p.is_reversed AND NOT p.is_pending) x
GROUP BY 1, 2
