SELECT installment_id, loan_id, installment_number, due_date, principal_due, interest_due, installment_status,
       reason
FROM (SELECT i.*,
             CASE WHEN installment_id IS NULL THEN 'null_key'
                  WHEN NOT EXISTS (SELECT 1 FROM loans l WHERE l.loan_id = i.loan_id) THEN 'unknown_loan'
                  WHEN NOT EXISTS (SELECT 1 FROM loans l
                                   WHERE l.loan_id = i.loan_id AND l.term_months >= i.installment_number
                                     AND l.origination_date <= i.due_date) THEN 'outside_loan_terms' END AS reason
      FROM installments i) t
WHERE reason IS NOT NULL
