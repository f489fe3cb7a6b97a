WITH eligible AS (
    SELECT *, date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS month
    FROM payments
    WHERE payment_amount > 0 AND loaded_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
      AND installment_id IN (SELECT installment_id FROM installments WHERE installment_id IS NOT NULL)),
month_ends AS (SELECT DISTINCT month FROM eligible),
known AS (
    SELECT strftime(payment_date, '%Y-%m') AS collection_month, k AS known, count(*) AS n, sum(payment_amount) AS total
    FROM (SELECT e.*, m.month AS k,
                 row_number() OVER (PARTITION BY m.month, e.payment_id
                                    ORDER BY e.loaded_at DESC, e.loan_id ASC NULLS FIRST, e.installment_id ASC NULLS FIRST,
                                             e.payment_date ASC NULLS FIRST, e.payment_amount, e.payment_channel ASC NULLS FIRST,
                                             e.payment_status ASC NULLS FIRST) AS rn
          FROM month_ends m JOIN eligible e ON e.month <= m.month) v
    WHERE rn = 1 AND payment_status NOT IN ('REVERSED', 'PENDING') AND installment_id IN (SELECT installment_id FROM stg_installments)
    GROUP BY 1, 2),
filled AS (
    SELECT c.collection_month, m.month, coalesce(k.n, 0) AS n, coalesce(k.total, 0) AS total
    FROM (SELECT DISTINCT collection_month FROM known) c CROSS JOIN month_ends m
    LEFT JOIN known k ON k.collection_month IS NOT DISTINCT FROM c.collection_month AND k.known = m.month)
SELECT collection_month, strftime(month, '%Y-%m') AS known_month, n AS payment_count, total AS total_collected, total - total_before AS change_amount
FROM (SELECT *, lag(n, 1, 0) OVER w AS n_before, lag(total, 1, 0) OVER w AS total_before FROM filled
      WINDOW w AS (PARTITION BY collection_month ORDER BY month)) f
WHERE n <> n_before OR total <> total_before
