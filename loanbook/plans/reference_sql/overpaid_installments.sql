SELECT installment_id, loan_id, total_due, total_paid, CAST(total_paid - total_due AS DECIMAL(38,2)) AS excess
FROM balances WHERE total_due IS NOT NULL AND total_paid > total_due
