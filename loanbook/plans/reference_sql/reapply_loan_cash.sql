SELECT installment_id, loan_id, due_date, installment_status, total_due, covered,
       CASE WHEN total_due < 0 THEN 0 ELSE total_due - covered END AS shortfall,
       coalesce(installment_status = 'LATE' AND greatest(total_due, 0) - covered = 0, false) AS late_but_covered
FROM (SELECT *, CASE WHEN total_due > 0 THEN greatest(0, least(total_due, cash - earlier)) ELSE 0 END AS covered
      FROM (SELECT b.*, sum(b.total_paid) OVER (PARTITION BY b.loan_id) AS cash,
                   coalesce(sum(CASE WHEN b.total_due > 0 THEN b.total_due END) OVER (PARTITION BY b.loan_id
                       ORDER BY b.due_date NULLS LAST, i.installment_number NULLS LAST, b.installment_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
            FROM balances b JOIN stg_installments i USING (installment_id)) x) y
