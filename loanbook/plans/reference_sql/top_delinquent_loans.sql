SELECT CAST(row_number() OVER (ORDER BY days_overdue DESC, outstanding DESC NULLS LAST, loan_id ASC) AS INTEGER)
           AS ranking,
       loan_id, customer_id, customer_name, city, segment, product_type, cohort, disbursement_date,
       principal_amount, loan_status, late_installments, days_overdue, outstanding, recovered,
       CASE WHEN principal_amount = 0 OR outstanding IS NULL THEN NULL
            ELSE CAST((2 * CAST(outstanding * 100 AS HUGEINT) * 10000 + CAST(principal_amount * 100 AS HUGEINT))
                      // (2 * CAST(principal_amount * 100 AS HUGEINT)) AS DOUBLE) / 100 END AS outstanding_pct
FROM arrears
ORDER BY ranking
LIMIT 10
