SELECT c.loan_cohort, c.age AS months_on_book, n.loan_count, count(DISTINCT d.loan_id) AS defaulted_loans,
       round(count(DISTINCT d.loan_id) * 100.0 / n.loan_count, 2) AS default_pct
FROM (SELECT DISTINCT loan_cohort, s.month_no - year(origination_date) * 12 - month(origination_date) AS age
      FROM stg_loans l JOIN stg_snapshots s USING (loan_id) WHERE l.is_valid) c
JOIN (SELECT loan_cohort, count(*) AS loan_count FROM stg_loans WHERE is_valid GROUP BY loan_cohort) n ON n.loan_cohort = c.loan_cohort
LEFT JOIN (SELECT l.loan_id, loan_cohort, s.month_no - year(origination_date) * 12 - month(origination_date) AS age
           FROM stg_loans l JOIN stg_snapshots s USING (loan_id) WHERE l.is_valid AND s.loan_status = 'DEFAULT') d
       ON d.loan_cohort = c.loan_cohort AND d.age BETWEEN 0 AND c.age
WHERE c.age >= 0
GROUP BY c.loan_cohort, c.age, n.loan_count
