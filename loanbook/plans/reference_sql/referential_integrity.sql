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
