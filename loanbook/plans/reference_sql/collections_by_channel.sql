SELECT p.payment_date AS collection_date, p.payment_channel, count(*) AS payment_count,
       CAST(sum(p.payment_amount) AS DECIMAL(38,2)) AS total_collected,
       CAST(coalesce(sum(p.payment_amount) FILTER (WHERE p.payment_date > i.due_date), 0) AS DECIMAL(38,2))
           AS late_collected
FROM settled p JOIN stg_installments i ON p.installment_id = i.installment_id
GROUP BY ALL
