SELECT 'loans' AS table_name, loan_status AS raw_status,
       upper(regexp_replace(loan_status, '^[WS]+|[WS]+$', '', 'g')) AS clean_status,
       upper(regexp_replace(loan_status, '^[WS]+|[WS]+$', '', 'g')) IN ('ACTIVE', 'CLOSED', 'DEFAULT') AS in_domain,
       count(*) AS row_count
FROM loans WHERE loan_status IS NOT NULL GROUP BY loan_status
UNION ALL
SELECT 'installments', installment_status,
       upper(regexp_replace(installment_status, '^[WS]+|[WS]+$', '', 'g')),
       upper(regexp_replace(installment_status, '^[WS]+|[WS]+$', '', 'g')) IN ('PAID', 'PARTIAL', 'LATE', 'DUE'),
       count(*)
FROM installments WHERE installment_status IS NOT NULL GROUP BY installment_status
