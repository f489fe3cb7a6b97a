SELECT strftime(due_date, '%Y-%m') AS due_month, installment_status, count(*) AS installment_count,
       CAST(sum(total_due) AS DECIMAL(38,2)) AS total_due_sum, CAST(sum(balance) AS DECIMAL(38,2)) AS balance_sum
FROM balances GROUP BY ALL
