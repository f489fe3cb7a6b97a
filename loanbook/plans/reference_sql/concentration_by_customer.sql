SELECT t.dimension, t.name, t.open_loans, t.total_principal, t.total_outstanding,
       CAST(t.total_principal AS DOUBLE) / nullif(CAST(book.principal AS DOUBLE), 0) AS principal_share,
       CAST(t.total_outstanding AS DOUBLE) / nullif(CAST(book.outstanding AS DOUBLE), 0) AS outstanding_share,
       rank() OVER largest AS exposure_rank,
       CAST(sum(coalesce(t.total_outstanding, 0)) OVER largest AS DOUBLE) / nullif(CAST(book.outstanding AS DOUBLE), 0) AS cumulative_share
FROM (SELECT 'customer' AS dimension, customer_id AS name, count(*) AS open_loans, sum(principal_amount) AS total_principal,
             sum(outstanding) AS total_outstanding FROM delinquency GROUP BY customer_id
      UNION ALL
      SELECT 'city', city, count(*), sum(principal_amount), sum(outstanding) FROM delinquency GROUP BY city) t,
     (SELECT sum(principal_amount) AS principal, sum(outstanding) AS outstanding FROM delinquency) book
WINDOW largest AS (PARTITION BY t.dimension ORDER BY coalesce(t.total_outstanding, 0) DESC)
