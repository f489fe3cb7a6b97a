SELECT loan_id, count(*) AS payment_count, CAST(sum(payment_amount) AS DECIMAL(38,2)) AS total_paid,
       min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date
FROM settled GROUP BY loan_id
