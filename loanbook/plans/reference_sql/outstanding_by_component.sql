SELECT d.loan_id, d.loan_cohort, d.segment, d.portfolio_state, d.outstanding,
       CASE WHEN c.loan_id IS NULL THEN 0 ELSE c.interest END AS interest_outstanding,
       CASE WHEN c.loan_id IS NULL THEN 0 ELSE c.principal END AS principal_outstanding
FROM delinquency d LEFT JOIN (
    SELECT loan_id, sum(CASE WHEN owed THEN interest_left ELSE 0 END) AS interest,
           sum(CASE WHEN owed THEN balance - interest_left ELSE 0 END) AS principal
    FROM (SELECT b.loan_id, b.balance, coalesce(b.installment_status IN ('LATE', 'DUE', 'PARTIAL'), false) AS owed,
                 CASE WHEN b.balance IS NOT NULL
                      THEN greatest(0, least(greatest(i.interest_due, 0), greatest(i.total_due, 0)) - b.total_paid) END AS interest_left
          FROM balances b JOIN stg_installments i USING (installment_id)) x
    GROUP BY loan_id) c ON c.loan_id = d.loan_id
