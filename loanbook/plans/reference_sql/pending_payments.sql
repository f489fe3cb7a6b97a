SELECT payment_id, loan_id, installment_id, payment_date, payment_amount, payment_channel, raw_loaded_at,
       CAST(date_diff('day', payment_date, current_date) AS INTEGER) AS days_pending
FROM stg_payments WHERE is_pending
