SELECT 'payments_to_loans' AS "check", payment_id AS child_id, loan_id AS parent_key
FROM stg_payments p WHERE NOT EXISTS (SELECT 1 FROM stg_loans l WHERE l.loan_id = p.loan_id)
UNION ALL
SELECT 'payments_to_installments', payment_id, installment_id
FROM stg_payments p WHERE NOT EXISTS (SELECT 1 FROM stg_installments i WHERE i.installment_id = p.installment_id)
UNION ALL
SELECT 'installments_to_loans', installment_id, loan_id
FROM stg_installments i WHERE NOT EXISTS (SELECT 1 FROM stg_loans l WHERE l.loan_id = i.loan_id)
