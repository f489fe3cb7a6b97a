SELECT installment_id, loan_id, due_date, installment_status, balance,
       CAST(date_diff('day', due_date, current_date) AS INTEGER) AS days_past_due
FROM balances
WHERE installment_status IN ('DUE', 'PARTIAL') AND due_date < current_date AND balance > 0
