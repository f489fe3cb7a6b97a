SELECT entity, validity, count(*) AS row_count FROM (
    SELECT 'customers' AS entity, CASE WHEN is_valid IS NULL THEN 'null' WHEN is_valid THEN 'true' ELSE 'false' END
        AS validity FROM stg_customers
    UNION ALL SELECT 'loans', CASE WHEN is_valid IS NULL THEN 'null' WHEN is_valid THEN 'true' ELSE 'false' END
        FROM stg_loans
    UNION ALL SELECT 'installments', CASE WHEN is_valid IS NULL THEN 'null' WHEN is_valid THEN 'true' ELSE 'false' END
        FROM stg_installments) t
GROUP BY entity, validity
