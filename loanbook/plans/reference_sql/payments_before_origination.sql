SELECT p.payment_id, p.loan_id, p.payment_date, l.origination_date,
       CAST(date_diff('day', p.payment_date, l.origination_date) AS INTEGER) AS days_before
FROM stg_payments p JOIN stg_loans l ON p.loan_id = l.loan_id
WHERE p.payment_date < l.origination_date
