SELECT segment, segment_rank, loan_id, customer_id, days_overdue, outstanding, principal_amount
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY segment
                                        ORDER BY days_overdue DESC, outstanding DESC NULLS LAST, loan_id ASC)
                     AS INTEGER) AS segment_rank
      FROM arrears) r
WHERE segment_rank <= 10
