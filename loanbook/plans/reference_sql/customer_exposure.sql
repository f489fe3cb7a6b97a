SELECT customer_id, count(*) AS open_loans,
       count(*) FILTER (WHERE portfolio_state = 'DELINQUENT') AS delinquent_loans,
       CAST(sum(principal_amount) AS DECIMAL(38,2)) AS total_principal,
       CAST(sum(outstanding) AS DECIMAL(38,2)) AS total_outstanding,
       max(days_overdue) AS max_days_overdue
FROM delinquency GROUP BY customer_id
