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
