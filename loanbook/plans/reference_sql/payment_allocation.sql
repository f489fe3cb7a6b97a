SELECT payment_id, installment_id, loan_id, payment_date, payment_amount, interest_paid,
       room_paid - interest_paid AS principal_paid, payment_amount - room_paid AS excess_paid
FROM (SELECT *, CASE WHEN total IS NOT NULL THEN greatest(0, least(payment_amount, interest - before)) END AS interest_paid,
             CASE WHEN total IS NOT NULL THEN greatest(0, least(payment_amount, total - before)) END AS room_paid
      FROM (SELECT p.payment_id, p.installment_id, i.loan_id, p.payment_date, p.payment_amount,
                   CASE WHEN i.total_due < 0 THEN 0 ELSE i.total_due END AS total,
                   least(greatest(i.interest_due, 0), greatest(i.total_due, 0)) AS interest,
                   coalesce(sum(p.payment_amount) OVER (PARTITION BY p.installment_id
                       ORDER BY p.payment_date NULLS LAST, p.raw_loaded_at, p.payment_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
            FROM settled p JOIN stg_installments i ON p.installment_id = i.installment_id) x) y
