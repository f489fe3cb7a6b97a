SELECT l.origination_date AS disbursement_date, c.city, c.segment, l.product_type,
       count(*) AS loan_count,
       CAST(sum(l.principal_amount) AS DECIMAL(38,2)) AS total_disbursed,
       CAST(((2 * CAST(sum(l.principal_amount) * 100 AS HUGEINT) * 10000 + count(*)) // (2 * count(*)))
            AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) AS avg_disbursed,
       min(l.principal_amount) AS min_disbursed,
       max(l.principal_amount) AS max_disbursed
FROM stg_loans l JOIN stg_customers c ON l.customer_id = c.customer_id
WHERE l.is_valid AND c.is_valid
GROUP BY ALL
