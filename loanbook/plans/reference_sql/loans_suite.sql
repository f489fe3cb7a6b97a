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
