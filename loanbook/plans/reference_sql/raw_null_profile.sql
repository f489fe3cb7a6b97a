SELECT table_name, column_name, row_count, null_count FROM (
UNPIVOT (SELECT 'customers' AS table_name, count(*) AS row_count,
                count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                count(*) FILTER (WHERE full_name IS NULL) AS full_name,
                count(*) FILTER (WHERE city IS NULL) AS city,
                count(*) FILTER (WHERE segment IS NULL) AS segment,
                count(*) FILTER (WHERE monthly_income IS NULL) AS monthly_income,
                count(*) FILTER (WHERE created_at IS NULL) AS created_at
         FROM customers)
ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count
UNION ALL BY NAME
UNPIVOT (SELECT 'loans' AS table_name, count(*) AS row_count,
                count(*) FILTER (WHERE loan_id IS NULL) AS loan_id,
                count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                count(*) FILTER (WHERE origination_date IS NULL) AS origination_date,
                count(*) FILTER (WHERE principal_amount IS NULL) AS principal_amount,
                count(*) FILTER (WHERE annual_rate IS NULL) AS annual_rate,
                count(*) FILTER (WHERE term_months IS NULL) AS term_months,
                count(*) FILTER (WHERE loan_status IS NULL) AS loan_status,
                count(*) FILTER (WHERE product_type IS NULL) AS product_type
         FROM loans)
ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count
UNION ALL BY NAME
UNPIVOT (SELECT 'installments' AS table_name, count(*) AS row_count,
                count(*) FILTER (WHERE installment_id IS NULL) AS installment_id,
                count(*) FILTER (WHERE loan_id IS NULL) AS loan_id,
                count(*) FILTER (WHERE installment_number IS NULL) AS installment_number,
                count(*) FILTER (WHERE due_date IS NULL) AS due_date,
                count(*) FILTER (WHERE principal_due IS NULL) AS principal_due,
                count(*) FILTER (WHERE interest_due IS NULL) AS interest_due,
                count(*) FILTER (WHERE installment_status IS NULL) AS installment_status
         FROM installments)
ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count
UNION ALL BY NAME
UNPIVOT (SELECT 'payments' AS table_name, count(*) AS row_count,
                count(*) FILTER (WHERE payment_id IS NULL) AS payment_id,
                count(*) FILTER (WHERE loan_id IS NULL) AS loan_id,
                count(*) FILTER (WHERE installment_id IS NULL) AS installment_id,
                count(*) FILTER (WHERE payment_date IS NULL) AS payment_date,
                count(*) FILTER (WHERE payment_amount IS NULL) AS payment_amount,
                count(*) FILTER (WHERE payment_channel IS NULL) AS payment_channel,
                count(*) FILTER (WHERE payment_status IS NULL) AS payment_status,
                count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at
         FROM payments)
ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count
) u
