SELECT 'staging.customers' AS object_name, (SELECT count(*) FROM stg_customers) AS row_count
UNION ALL SELECT 'staging.loans', (SELECT count(*) FROM stg_loans)
UNION ALL SELECT 'staging.installments', (SELECT count(*) FROM stg_installments)
UNION ALL SELECT 'staging.payments', (SELECT count(*) FROM stg_payments)
UNION ALL SELECT 'analytics.daily_disbursements',
    (SELECT count(*) FROM (SELECT 1 FROM stg_loans l JOIN stg_customers c ON l.customer_id = c.customer_id
                           WHERE l.is_valid AND c.is_valid
                           GROUP BY l.origination_date, c.city, c.segment, l.product_type) g)
UNION ALL SELECT 'analytics.daily_collections',
    (SELECT count(*) FROM (SELECT 1 FROM settled p JOIN stg_installments i ON p.installment_id = i.installment_id
                           GROUP BY p.payment_date) g)
UNION ALL SELECT 'analytics.cohort_portfolio',
    (SELECT count(*) FROM (SELECT 1 FROM delinquency GROUP BY loan_cohort, segment, portfolio_state) g)
UNION ALL SELECT 'analytics.top_delinquent_loans', (SELECT least(count(*), 10) FROM arrears)
