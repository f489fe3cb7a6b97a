SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows FROM (
    SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows
    UNION ALL SELECT 'loans', (SELECT count(*) FROM loans), (SELECT count(*) FROM (SELECT DISTINCT * FROM loans))
    UNION ALL SELECT 'installments', (SELECT count(*) FROM installments),
                     (SELECT count(*) FROM (SELECT DISTINCT * FROM installments))
    UNION ALL SELECT 'payments', (SELECT count(*) FROM payments),
                     (SELECT count(*) FROM (SELECT DISTINCT * FROM payments))) t
