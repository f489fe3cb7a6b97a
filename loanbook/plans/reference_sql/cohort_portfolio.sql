SELECT loan_cohort AS cohort, segment, portfolio_state,
       count(*) AS loan_count,
       CAST(sum(principal_amount) AS DECIMAL(38,2)) AS total_principal,
       CAST(sum(outstanding) AS DECIMAL(38,2)) AS total_outstanding,
       CAST(sign(sum(days_overdue)) * ((2 * abs(CAST(sum(days_overdue) AS HUGEINT)) * 10 + count(*)) // (2 * count(*)))
            AS DOUBLE) / 10 AS avg_days_overdue,
       max(days_overdue) AS max_days_overdue,
       CAST((2 * CAST(count(*) FILTER (WHERE portfolio_state = 'DELINQUENT') AS HUGEINT) * 10000 + count(*))
            // (2 * count(*)) AS DOUBLE) / 100 AS delinquency_pct
FROM delinquency
GROUP BY loan_cohort, segment, portfolio_state
