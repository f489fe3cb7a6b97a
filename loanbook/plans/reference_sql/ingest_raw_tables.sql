SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'loans', count(*) FROM loans
UNION ALL SELECT 'installments', count(*) FROM installments
UNION ALL SELECT 'payments', count(*) FROM payments
