SELECT payment_date, count(*) AS payments, CAST(count(DISTINCT loan_id) AS DOUBLE) AS paying_loans
FROM settled GROUP BY payment_date
