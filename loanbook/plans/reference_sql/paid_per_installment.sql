SELECT installment_id, CAST(total_paid AS DECIMAL(38,2)) AS total_paid FROM paid
