SELECT payment_id, loan_id, installment_id, payment_date, payment_amount, payment_channel, payment_status,
       loaded_at, reason
FROM (SELECT p.*,
             CASE WHEN loaded_at IS NULL THEN 'null_loaded_at'
                  WHEN payment_amount IS NULL OR payment_amount <= 0 THEN 'non_positive_amount'
                  WHEN NOT EXISTS (SELECT 1 FROM installments i WHERE i.installment_id = p.installment_id)
                      THEN 'unknown_installment' END AS reason
      FROM payments p) t
WHERE reason IS NOT NULL
