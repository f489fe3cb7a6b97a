SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS row_count,
       count(DISTINCT (customer_id, full_name, city, segment, monthly_income, created_at)) AS distinct_rows
FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'loans', loan_id, count(*),
       count(DISTINCT (loan_id, customer_id, origination_date, principal_amount, annual_rate, term_months,
                       loan_status, product_type))
FROM loans WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1
UNION ALL
SELECT 'installments', installment_id, count(*),
       count(DISTINCT (installment_id, loan_id, installment_number, due_date, principal_due, interest_due,
                       installment_status))
FROM installments WHERE installment_id IS NOT NULL GROUP BY installment_id HAVING count(*) > 1
UNION ALL
SELECT 'payments', payment_id, count(*),
       count(DISTINCT (payment_id, loan_id, installment_id, payment_date, payment_amount, payment_channel,
                       payment_status, loaded_at))
FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
