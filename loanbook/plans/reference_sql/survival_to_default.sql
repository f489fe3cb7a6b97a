WITH ends AS (
    SELECT loan_id, product_type, coalesce(min(age) FILTER (WHERE status = 'DEFAULT'), max(age)) AS age,
           count(*) FILTER (WHERE status = 'DEFAULT') > 0 AS defaulted
    FROM (SELECT l.loan_id, l.product_type, s.loan_status AS status,
                 s.month_no - year(l.origination_date) * 12 - month(l.origination_date) AS age
          FROM stg_loans l JOIN stg_snapshots s USING (loan_id) WHERE l.is_valid) x
    WHERE age >= 0 GROUP BY loan_id, product_type
), ages AS (
    SELECT a.product_type, a.age, count(*) AS at_risk,
           count(*) FILTER (WHERE e.age = a.age AND e.defaulted) AS defaults,
           count(*) FILTER (WHERE e.age = a.age AND NOT e.defaulted) AS leavers
    FROM (SELECT DISTINCT product_type, age FROM ends) a
    JOIN ends e ON e.product_type IS NOT DISTINCT FROM a.product_type AND e.age >= a.age
    GROUP BY a.product_type, a.age
)
SELECT product_type, age AS months_on_book, at_risk, defaults, leavers, survival,
       CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error
FROM (SELECT a.*, product(1 - b.defaults / b.at_risk) AS survival,
             sum(b.defaults / nullif(b.at_risk * (b.at_risk - b.defaults), 0)) AS spread
      FROM ages a JOIN ages b ON a.product_type IS NOT DISTINCT FROM b.product_type AND b.age <= a.age
      GROUP BY ALL) x
