SELECT count(*) FILTER (WHERE passed) AS passed_checks, count(*) FILTER (WHERE NOT passed) AS failed_checks,
       CAST(CASE WHEN count(*) FILTER (WHERE NOT passed) = 0 THEN 0 ELSE 1 END AS INTEGER) AS status
FROM (
SELECT * FROM (
SELECT 'customers' AS suite, 'row_count' AS "check", CAST(NULL AS VARCHAR) AS "column",
       count(*) > 0 AS passed, CAST(CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS BIGINT) AS violations,
       count(*) AS observed, CAST([] AS VARCHAR[]) AS sample_ids
FROM stg_customers
UNION ALL
SELECT 'customers', 'not_null', 'customer_id', (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL) = 0, (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT customer_id AS k FROM stg_customers WHERE (customer_id IS NULL) AND customer_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'customers', 'not_null', 'full_name', (SELECT count(*) FROM stg_customers WHERE full_name IS NULL) = 0, (SELECT count(*) FROM stg_customers WHERE full_name IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT customer_id AS k FROM stg_customers WHERE (full_name IS NULL) AND customer_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'customers', 'not_null', 'city', (SELECT count(*) FROM stg_customers WHERE city IS NULL) = 0, (SELECT count(*) FROM stg_customers WHERE city IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT customer_id AS k FROM stg_customers WHERE (city IS NULL) AND customer_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'customers', 'not_null', 'created_at', (SELECT count(*) FROM stg_customers WHERE created_at IS NULL) = 0, (SELECT count(*) FROM stg_customers WHERE created_at IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT customer_id AS k FROM stg_customers WHERE (created_at IS NULL) AND customer_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'customers', 'unique', 'customer_id', (SELECT count(*) FROM stg_customers WHERE customer_id IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) = 0, (SELECT count(*) FROM stg_customers WHERE customer_id IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT customer_id AS k FROM stg_customers WHERE (customer_id IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AND customer_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'customers', 'in_set', 'segment', (SELECT count(*) FROM stg_customers WHERE segment IS NOT NULL AND segment NOT IN ('Mass Market', 'Premium', 'SME')) = 0, (SELECT count(*) FROM stg_customers WHERE segment IS NOT NULL AND segment NOT IN ('Mass Market', 'Premium', 'SME')), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT customer_id AS k FROM stg_customers WHERE (segment IS NOT NULL AND segment NOT IN ('Mass Market', 'Premium', 'SME')) AND customer_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'customers', 'between', 'monthly_income', (SELECT count(*) FROM stg_customers WHERE monthly_income IS NOT NULL AND NOT (monthly_income > 0)) = 0, (SELECT count(*) FROM stg_customers WHERE monthly_income IS NOT NULL AND NOT (monthly_income > 0)), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT customer_id AS k FROM stg_customers WHERE (monthly_income IS NOT NULL AND NOT (monthly_income > 0)) AND customer_id IS NOT NULL ORDER BY k LIMIT 10) s)
) r0
UNION ALL
SELECT * FROM (
SELECT 'loans' AS suite, 'row_count' AS "check", CAST(NULL AS VARCHAR) AS "column",
       count(*) > 0 AS passed, CAST(CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS BIGINT) AS violations,
       count(*) AS observed, CAST([] AS VARCHAR[]) AS sample_ids
FROM stg_loans
UNION ALL
SELECT 'loans', 'not_null', 'loan_id', (SELECT count(*) FROM stg_loans WHERE loan_id IS NULL) = 0, (SELECT count(*) FROM stg_loans WHERE loan_id IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT loan_id AS k FROM stg_loans WHERE (loan_id IS NULL) AND loan_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'loans', 'not_null', 'customer_id', (SELECT count(*) FROM stg_loans WHERE customer_id IS NULL) = 0, (SELECT count(*) FROM stg_loans WHERE customer_id IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT loan_id AS k FROM stg_loans WHERE (customer_id IS NULL) AND loan_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'loans', 'not_null', 'origination_date', (SELECT count(*) FROM stg_loans WHERE origination_date IS NULL) = 0, (SELECT count(*) FROM stg_loans WHERE origination_date IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT loan_id AS k FROM stg_loans WHERE (origination_date IS NULL) AND loan_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'loans', 'not_null', 'loan_cohort', (SELECT count(*) FROM stg_loans WHERE loan_cohort IS NULL) = 0, (SELECT count(*) FROM stg_loans WHERE loan_cohort IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT loan_id AS k FROM stg_loans WHERE (loan_cohort IS NULL) AND loan_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'loans', 'not_null', 'product_type', (SELECT count(*) FROM stg_loans WHERE product_type IS NULL) = 0, (SELECT count(*) FROM stg_loans WHERE product_type IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT loan_id AS k FROM stg_loans WHERE (product_type IS NULL) AND loan_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'loans', 'unique', 'loan_id', (SELECT count(*) FROM stg_loans WHERE loan_id IN (SELECT loan_id FROM stg_loans WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1)) = 0, (SELECT count(*) FROM stg_loans WHERE loan_id IN (SELECT loan_id FROM stg_loans WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1)), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT loan_id AS k FROM stg_loans WHERE (loan_id IN (SELECT loan_id FROM stg_loans WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1)) AND loan_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'loans', 'in_set', 'loan_status', (SELECT count(*) FROM stg_loans WHERE loan_status IS NOT NULL AND loan_status NOT IN ('ACTIVE', 'CLOSED', 'DEFAULT')) = 0, (SELECT count(*) FROM stg_loans WHERE loan_status IS NOT NULL AND loan_status NOT IN ('ACTIVE', 'CLOSED', 'DEFAULT')), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT loan_id AS k FROM stg_loans WHERE (loan_status IS NOT NULL AND loan_status NOT IN ('ACTIVE', 'CLOSED', 'DEFAULT')) AND loan_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'loans', 'between', 'annual_rate', (SELECT count(*) FROM stg_loans WHERE annual_rate IS NOT NULL AND NOT (annual_rate BETWEEN 0.01 AND 0.99)) = 0, (SELECT count(*) FROM stg_loans WHERE annual_rate IS NOT NULL AND NOT (annual_rate BETWEEN 0.01 AND 0.99)), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT loan_id AS k FROM stg_loans WHERE (annual_rate IS NOT NULL AND NOT (annual_rate BETWEEN 0.01 AND 0.99)) AND loan_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'loans', 'between', 'principal_amount', (SELECT count(*) FROM stg_loans WHERE principal_amount IS NOT NULL AND NOT (principal_amount >= 1)) = 0, (SELECT count(*) FROM stg_loans WHERE principal_amount IS NOT NULL AND NOT (principal_amount >= 1)), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT loan_id AS k FROM stg_loans WHERE (principal_amount IS NOT NULL AND NOT (principal_amount >= 1)) AND loan_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'loans', 'between', 'term_months', (SELECT count(*) FROM stg_loans WHERE term_months IS NOT NULL AND NOT (term_months BETWEEN 1 AND 360)) = 0, (SELECT count(*) FROM stg_loans WHERE term_months IS NOT NULL AND NOT (term_months BETWEEN 1 AND 360)), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT loan_id AS k FROM stg_loans WHERE (term_months IS NOT NULL AND NOT (term_months BETWEEN 1 AND 360)) AND loan_id IS NOT NULL ORDER BY k LIMIT 10) s)
) r1
UNION ALL
SELECT * FROM (
SELECT 'installments' AS suite, 'row_count' AS "check", CAST(NULL AS VARCHAR) AS "column",
       count(*) > 0 AS passed, CAST(CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS BIGINT) AS violations,
       count(*) AS observed, CAST([] AS VARCHAR[]) AS sample_ids
FROM stg_installments
UNION ALL
SELECT 'installments', 'not_null', 'installment_id', (SELECT count(*) FROM stg_installments WHERE installment_id IS NULL) = 0, (SELECT count(*) FROM stg_installments WHERE installment_id IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT installment_id AS k FROM stg_installments WHERE (installment_id IS NULL) AND installment_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'installments', 'not_null', 'loan_id', (SELECT count(*) FROM stg_installments WHERE loan_id IS NULL) = 0, (SELECT count(*) FROM stg_installments WHERE loan_id IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT installment_id AS k FROM stg_installments WHERE (loan_id IS NULL) AND installment_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'installments', 'not_null', 'due_date', (SELECT count(*) FROM stg_installments WHERE due_date IS NULL) = 0, (SELECT count(*) FROM stg_installments WHERE due_date IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT installment_id AS k FROM stg_installments WHERE (due_date IS NULL) AND installment_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'installments', 'unique', 'installment_id', (SELECT count(*) FROM stg_installments WHERE installment_id IN (SELECT installment_id FROM stg_installments WHERE installment_id IS NOT NULL GROUP BY installment_id HAVING count(*) > 1)) = 0, (SELECT count(*) FROM stg_installments WHERE installment_id IN (SELECT installment_id FROM stg_installments WHERE installment_id IS NOT NULL GROUP BY installment_id HAVING count(*) > 1)), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT installment_id AS k FROM stg_installments WHERE (installment_id IN (SELECT installment_id FROM stg_installments WHERE installment_id IS NOT NULL GROUP BY installment_id HAVING count(*) > 1)) AND installment_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'installments', 'in_set', 'installment_status', (SELECT count(*) FROM stg_installments WHERE installment_status IS NOT NULL AND installment_status NOT IN ('PAID', 'PARTIAL', 'LATE', 'DUE')) = 0, (SELECT count(*) FROM stg_installments WHERE installment_status IS NOT NULL AND installment_status NOT IN ('PAID', 'PARTIAL', 'LATE', 'DUE')), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT installment_id AS k FROM stg_installments WHERE (installment_status IS NOT NULL AND installment_status NOT IN ('PAID', 'PARTIAL', 'LATE', 'DUE')) AND installment_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'installments', 'between', 'principal_due', (SELECT count(*) FROM stg_installments WHERE principal_due IS NOT NULL AND NOT (principal_due > 0)) = 0, (SELECT count(*) FROM stg_installments WHERE principal_due IS NOT NULL AND NOT (principal_due > 0)), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT installment_id AS k FROM stg_installments WHERE (principal_due IS NOT NULL AND NOT (principal_due > 0)) AND installment_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'installments', 'between', 'interest_due', (SELECT count(*) FROM stg_installments WHERE interest_due IS NOT NULL AND NOT (interest_due >= 0)) = 0, (SELECT count(*) FROM stg_installments WHERE interest_due IS NOT NULL AND NOT (interest_due >= 0)), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT installment_id AS k FROM stg_installments WHERE (interest_due IS NOT NULL AND NOT (interest_due >= 0)) AND installment_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'installments', 'between', 'installment_number', (SELECT count(*) FROM stg_installments WHERE installment_number IS NOT NULL AND NOT (installment_number >= 1)) = 0, (SELECT count(*) FROM stg_installments WHERE installment_number IS NOT NULL AND NOT (installment_number >= 1)), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT installment_id AS k FROM stg_installments WHERE (installment_number IS NOT NULL AND NOT (installment_number >= 1)) AND installment_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'installments', 'between', 'total_due', (SELECT count(*) FROM stg_installments WHERE total_due IS NOT NULL AND NOT (total_due >= 0)) = 0, (SELECT count(*) FROM stg_installments WHERE total_due IS NOT NULL AND NOT (total_due >= 0)), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT installment_id AS k FROM stg_installments WHERE (total_due IS NOT NULL AND NOT (total_due >= 0)) AND installment_id IS NOT NULL ORDER BY k LIMIT 10) s)
) r2
UNION ALL
SELECT * FROM (
SELECT 'payments' AS suite, 'row_count' AS "check", CAST(NULL AS VARCHAR) AS "column",
       count(*) > 0 AS passed, CAST(CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS BIGINT) AS violations,
       count(*) AS observed, CAST([] AS VARCHAR[]) AS sample_ids
FROM stg_payments
UNION ALL
SELECT 'payments', 'not_null', 'payment_id', (SELECT count(*) FROM stg_payments WHERE payment_id IS NULL) = 0, (SELECT count(*) FROM stg_payments WHERE payment_id IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT payment_id AS k FROM stg_payments WHERE (payment_id IS NULL) AND payment_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'payments', 'not_null', 'loan_id', (SELECT count(*) FROM stg_payments WHERE loan_id IS NULL) = 0, (SELECT count(*) FROM stg_payments WHERE loan_id IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT payment_id AS k FROM stg_payments WHERE (loan_id IS NULL) AND payment_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'payments', 'not_null', 'installment_id', (SELECT count(*) FROM stg_payments WHERE installment_id IS NULL) = 0, (SELECT count(*) FROM stg_payments WHERE installment_id IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT payment_id AS k FROM stg_payments WHERE (installment_id IS NULL) AND payment_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'payments', 'not_null', 'payment_date', (SELECT count(*) FROM stg_payments WHERE payment_date IS NULL) = 0, (SELECT count(*) FROM stg_payments WHERE payment_date IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT payment_id AS k FROM stg_payments WHERE (payment_date IS NULL) AND payment_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'payments', 'unique', 'payment_id', (SELECT count(*) FROM stg_payments WHERE payment_id IN (SELECT payment_id FROM stg_payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1)) = 0, (SELECT count(*) FROM stg_payments WHERE payment_id IN (SELECT payment_id FROM stg_payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1)), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT payment_id AS k FROM stg_payments WHERE (payment_id IN (SELECT payment_id FROM stg_payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1)) AND payment_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'payments', 'in_set', 'payment_status', (SELECT count(*) FROM stg_payments WHERE payment_status IS NOT NULL AND payment_status NOT IN ('CONFIRMED', 'PENDING', 'REVERSED')) = 0, (SELECT count(*) FROM stg_payments WHERE payment_status IS NOT NULL AND payment_status NOT IN ('CONFIRMED', 'PENDING', 'REVERSED')), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT payment_id AS k FROM stg_payments WHERE (payment_status IS NOT NULL AND payment_status NOT IN ('CONFIRMED', 'PENDING', 'REVERSED')) AND payment_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'payments', 'between', 'payment_amount', (SELECT count(*) FROM stg_payments WHERE payment_amount IS NOT NULL AND NOT (payment_amount > 0)) = 0, (SELECT count(*) FROM stg_payments WHERE payment_amount IS NOT NULL AND NOT (payment_amount > 0)), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT payment_id AS k FROM stg_payments WHERE (payment_amount IS NOT NULL AND NOT (payment_amount > 0)) AND payment_id IS NOT NULL ORDER BY k LIMIT 10) s)
) r3
UNION ALL
SELECT * FROM (
SELECT 'cross_table' AS suite, "check", "column", violations = 0 AS passed, violations,
       CAST(NULL AS BIGINT) AS observed, sample_ids
FROM (
    SELECT 'payments_to_loans' AS "check", 'loan_id' AS "column",
           (SELECT count(*) FROM stg_payments p WHERE NOT EXISTS (SELECT 1 FROM stg_loans l WHERE l.loan_id = p.loan_id)) AS violations,
           (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT payment_id AS k FROM stg_payments p
                WHERE NOT EXISTS (SELECT 1 FROM stg_loans l WHERE l.loan_id = p.loan_id) AND payment_id IS NOT NULL
                ORDER BY k LIMIT 10) s) AS sample_ids
    UNION ALL
    SELECT 'payments_to_installments', 'installment_id',
           (SELECT count(*) FROM stg_payments p
            WHERE NOT EXISTS (SELECT 1 FROM stg_installments i WHERE i.installment_id = p.installment_id)),
           (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT payment_id AS k FROM stg_payments p
                WHERE NOT EXISTS (SELECT 1 FROM stg_installments i WHERE i.installment_id = p.installment_id)
                  AND payment_id IS NOT NULL ORDER BY k LIMIT 10) s)
    UNION ALL
    SELECT 'installments_to_loans', 'loan_id',
           (SELECT count(*) FROM stg_installments i WHERE NOT EXISTS (SELECT 1 FROM stg_loans l WHERE l.loan_id = i.loan_id)),
           (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT installment_id AS k FROM stg_installments i
                WHERE NOT EXISTS (SELECT 1 FROM stg_loans l WHERE l.loan_id = i.loan_id) AND installment_id IS NOT NULL
                ORDER BY k LIMIT 10) s)
) c
) r4
UNION ALL
SELECT * FROM (
SELECT 'cross_table' AS suite, 'payment_before_origination' AS "check", 'payment_date' AS "column",
       count(*) = 0 AS passed, count(*) AS violations, CAST(NULL AS BIGINT) AS observed,
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT p.payment_id AS k FROM stg_payments p
            JOIN stg_loans l ON p.loan_id = l.loan_id
            WHERE p.payment_date < l.origination_date AND p.payment_id IS NOT NULL ORDER BY k LIMIT 10) s) AS sample_ids
FROM stg_payments p JOIN stg_loans l ON p.loan_id = l.loan_id
WHERE p.payment_date < l.origination_date
) r5
) report
