SELECT coalesce(d.month, c.month) AS month, coalesce(d.product_type, c.product_type) AS product_type,
       CAST(coalesce(d.scheduled_due, 0) AS DECIMAL(38,2)) AS scheduled_due,
       CAST(coalesce(c.collected, 0) AS DECIMAL(38,2)) AS collected,
       CASE WHEN coalesce(d.scheduled_due, 0) = 0 THEN NULL
            ELSE CAST((2 * CAST(coalesce(c.collected, 0) * 100 AS HUGEINT) * 10000
                       + CAST(d.scheduled_due * 100 AS HUGEINT)) // (2 * CAST(d.scheduled_due * 100 AS HUGEINT))
                      AS DOUBLE) / 100 END AS collected_pct
FROM (SELECT strftime(i.due_date, '%Y-%m') AS month, l.product_type, sum(i.total_due) AS scheduled_due
      FROM stg_installments i LEFT JOIN stg_loans l ON i.loan_id = l.loan_id GROUP BY ALL) d
FULL OUTER JOIN
     (SELECT strftime(p.payment_date, '%Y-%m') AS month, l.product_type, sum(p.payment_amount) AS collected
      FROM settled p JOIN stg_installments i ON p.installment_id = i.installment_id
      LEFT JOIN stg_loans l ON i.loan_id = l.loan_id GROUP BY ALL) c
  ON d.month IS NOT DISTINCT FROM c.month AND d.product_type IS NOT DISTINCT FROM c.product_type
