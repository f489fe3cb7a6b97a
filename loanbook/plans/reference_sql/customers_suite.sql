SELECT 'customers' AS suite, 'row_count' AS "check", CAST(NULL AS VARCHAR) AS "column",
       count(*) > 0 AS passed, CAST(CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS BIGINT) AS violations,
       count(*) AS observed, CAST([] AS VARCHAR[]) AS sample_ids
FROM stg_customers
UNION ALL
SELECT 'customers', 'not_null', 'customer_id', (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL) = 0, (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT customer_id AS k FROM stg_customers WHERE (customer_id IS NULL) AND customer_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'customers', 'not_null', 'full_name', (SELECT count(*) FROM stg_customers WHERE full_name IS NULL) = 0, (SELECT count(*) FROM stg_customers WHERE full_name IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT customer_id AS k FROM stg_customers WHERE (full_name IS NULL) AND customer_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'customers', 'not_null', 'city', (SELECT count(*) FROM stg_customers WHERE city IS NULL) = 0, (SELECT count(*) FROM stg_customers WHERE city IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT customer_id AS k FROM stg_customers WHERE (city IS NULL) AND customer_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'customers', 'not_null', 'created_at', (SELECT count(*) FROM stg_customers WHERE created_at IS NULL) = 0, (SELECT count(*) FROM stg_customers WHERE created_at IS NULL), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT customer_id AS k FROM stg_customers WHERE (created_at IS NULL) AND customer_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'customers', 'unique', 'customer_id', (SELECT count(*) FROM stg_customers WHERE customer_id IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) = 0, (SELECT count(*) FROM stg_customers WHERE customer_id IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT customer_id AS k FROM stg_customers WHERE (customer_id IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AND customer_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'customers', 'in_set', 'segment', (SELECT count(*) FROM stg_customers WHERE segment IS NOT NULL AND segment NOT IN ('Mass Market', 'Premium', 'SME')) = 0, (SELECT count(*) FROM stg_customers WHERE segment IS NOT NULL AND segment NOT IN ('Mass Market', 'Premium', 'SME')), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT customer_id AS k FROM stg_customers WHERE (segment IS NOT NULL AND segment NOT IN ('Mass Market', 'Premium', 'SME')) AND customer_id IS NOT NULL ORDER BY k LIMIT 10) s)
UNION ALL
SELECT 'customers', 'between', 'monthly_income', (SELECT count(*) FROM stg_customers WHERE monthly_income IS NOT NULL AND NOT (monthly_income > 0)) = 0, (SELECT count(*) FROM stg_customers WHERE monthly_income IS NOT NULL AND NOT (monthly_income > 0)), CAST(NULL AS BIGINT),
       (SELECT coalesce(list(k ORDER BY k), []) FROM (SELECT DISTINCT customer_id AS k FROM stg_customers WHERE (monthly_income IS NOT NULL AND NOT (monthly_income > 0)) AND customer_id IS NOT NULL ORDER BY k LIMIT 10) s)
