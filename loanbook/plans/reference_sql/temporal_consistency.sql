SELECT 'cross_table' AS suite, 'payment_before_origination' AS "check", 'payment_date' AS "column",
       count(*) = 0 AS passed, count(*) AS violations, CAST(NULL AS BIGINT) AS observed,
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT p.payment_id AS k FROM stg_payments p
            JOIN stg_loans l ON p.loan_id = l.loan_id
            WHERE p.payment_date < l.origination_date AND p.payment_id IS NOT NULL ORDER BY k LIMIT 10) s) AS sample_ids
FROM stg_payments p JOIN stg_loans l ON p.loan_id = l.loan_id
WHERE p.payment_date < l.origination_date
