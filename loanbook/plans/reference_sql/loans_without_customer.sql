SELECT loan_id, customer_id, loan_status, principal_amount, is_valid
FROM stg_loans l WHERE NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = l.customer_id)
