SELECT l.loan_cohort, l.product_type, count(*) AS loan_count,
       CAST(sum(l.principal_amount) AS DECIMAL(38,2)) AS total_disbursed
FROM stg_loans l
WHERE l.is_valid AND l.customer_id IN (SELECT customer_id FROM stg_customers WHERE is_valid)
GROUP BY ALL
