SELECT p.payment_id, p.loan_id AS payment_loan_id, p.installment_id, i.loan_id AS installment_loan_id,
       p.payment_amount, p.payment_status
FROM stg_payments p JOIN stg_installments i ON p.installment_id = i.installment_id
WHERE p.loan_id IS NULL OR p.loan_id <> i.loan_id
