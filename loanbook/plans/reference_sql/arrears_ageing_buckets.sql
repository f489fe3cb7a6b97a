SELECT CASE WHEN dpd >= 361 THEN 'over 360' WHEN dpd >= 181 THEN '181-360' WHEN dpd >= 91 THEN '91-180'
            WHEN dpd >= 61 THEN '61-90' WHEN dpd >= 31 THEN '31-60' WHEN dpd >= 1 THEN '1-30' ELSE 'current' END
           AS dpd_bucket,
       CAST(CASE WHEN dpd >= 361 THEN 6 WHEN dpd >= 181 THEN 5 WHEN dpd >= 91 THEN 4 WHEN dpd >= 61 THEN 3
                 WHEN dpd >= 31 THEN 2 WHEN dpd >= 1 THEN 1 ELSE 0 END AS INTEGER) AS bucket_order,
       count(*) AS loan_count,
       CAST(sum(outstanding) AS DECIMAL(38,2)) AS total_outstanding,
       CAST(sum(past_due_balance) AS DECIMAL(38,2)) AS past_due_balance
FROM (SELECT d.loan_id, d.outstanding, coalesce(p.dpd, 0) AS dpd, coalesce(p.past_due_balance, 0) AS past_due_balance
      FROM delinquency d
      LEFT JOIN (SELECT loan_id, max(date_diff('day', due_date, current_date)) AS dpd,
                        sum(balance) AS past_due_balance
                 FROM balances WHERE due_date < current_date AND balance > 0
                   AND installment_status IN ('PARTIAL', 'LATE', 'DUE') GROUP BY loan_id) p
        ON d.loan_id = p.loan_id) l
GROUP BY ALL
