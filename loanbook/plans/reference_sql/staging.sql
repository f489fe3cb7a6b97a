-- Staging as a first full load produces it, written for DuckDB over the raw
-- tables customers, loans, installments and payments.  Prepended to every
-- reference query.  WS is the Unicode White_Space class; DL adds the
-- punctuation after which title case starts a new word.
stg_customers AS (
    SELECT customer_id,
           regexp_replace(full_name, '^[WS]+|[WS]+$', '', 'g') AS full_name,
           CASE WHEN city IS NOT NULL THEN array_to_string(list_transform(
                    range(1, length(c) + 1),
                    lambda i: CASE WHEN i = 1 OR regexp_full_match(substring(c, i - 1, 1), '[DL]')
                                   THEN upper(substring(c, i, 1)) ELSE lower(substring(c, i, 1)) END), '')
           END AS city,
           regexp_replace(segment, '^[WS]+|[WS]+$', '', 'g') AS segment,
           monthly_income,
           created_at,
           (monthly_income > 0) AND (segment IN ('Mass Market', 'Premium', 'SME')) AND (created_at IS NOT NULL)
               AS is_valid
    FROM (SELECT *, regexp_replace(city, '^[WS]+|[WS]+$', '', 'g') AS c,
                 row_number() OVER (PARTITION BY customer_id
                                    ORDER BY created_at DESC NULLS LAST, full_name ASC NULLS FIRST,
                                             city ASC NULLS FIRST, segment ASC NULLS FIRST,
                                             monthly_income ASC NULLS FIRST) AS rn
          FROM customers WHERE customer_id IS NOT NULL) x
    WHERE rn = 1
),
stg_loans AS (
    SELECT loan_id, customer_id, origination_date, principal_amount, annual_rate, term_months,
           upper(regexp_replace(loan_status, '^[WS]+|[WS]+$', '', 'g')) AS loan_status,
           regexp_replace(product_type, '^[WS]+|[WS]+$', '', 'g') AS product_type,
           strftime(origination_date, '%Y-%m') AS loan_cohort,
           (customer_id IS NOT NULL) AND (origination_date IS NOT NULL) AND (principal_amount > 0)
               AND (annual_rate BETWEEN 0.01 AND 0.99) AND (term_months > 0)
               AND (upper(regexp_replace(loan_status, '^[WS]+|[WS]+$', '', 'g')) IN ('ACTIVE', 'CLOSED', 'DEFAULT'))
               AS is_valid
    FROM (SELECT *, row_number() OVER (PARTITION BY loan_id
                                       ORDER BY origination_date DESC NULLS LAST, customer_id ASC NULLS FIRST,
                                                principal_amount ASC NULLS FIRST, annual_rate ASC NULLS FIRST,
                                                term_months ASC NULLS FIRST, loan_status ASC NULLS FIRST,
                                                product_type ASC NULLS FIRST) AS rn
          FROM loans WHERE loan_id IS NOT NULL) x
    WHERE rn = 1
),
stg_installments AS (
    SELECT installment_id, loan_id, installment_number, due_date, principal_due, interest_due,
           upper(regexp_replace(installment_status, '^[WS]+|[WS]+$', '', 'g')) AS installment_status,
           principal_due + interest_due AS total_due,
           (installment_number > 0) AND (principal_due > 0) AND (interest_due >= 0)
               AND (upper(regexp_replace(installment_status, '^[WS]+|[WS]+$', '', 'g'))
                    IN ('PAID', 'PARTIAL', 'LATE', 'DUE')) AS is_valid
    FROM (SELECT *, row_number() OVER (PARTITION BY installment_id
                                       ORDER BY due_date ASC NULLS LAST, loan_id ASC NULLS FIRST,
                                                installment_number ASC NULLS FIRST, principal_due ASC NULLS FIRST,
                                                interest_due ASC NULLS FIRST,
                                                installment_status ASC NULLS FIRST) AS rn
          FROM installments i
          WHERE installment_id IS NOT NULL
            AND EXISTS (SELECT 1 FROM loans l
                        WHERE l.loan_id = i.loan_id AND l.term_months >= i.installment_number
                          AND l.origination_date <= i.due_date)) x
    WHERE rn = 1
),
stg_payments AS (
    SELECT payment_id, loan_id, installment_id, payment_date, payment_amount, payment_channel, payment_status,
           loaded_at AS raw_loaded_at,
           payment_channel IS NULL AS has_null_channel,
           payment_status = 'REVERSED' AS is_reversed,
           payment_status = 'PENDING' AS is_pending
    FROM (SELECT *, row_number() OVER (PARTITION BY payment_id
                                       ORDER BY loaded_at DESC NULLS LAST, loan_id ASC NULLS FIRST,
                                                installment_id ASC NULLS FIRST, payment_date ASC NULLS FIRST,
                                                payment_amount ASC NULLS FIRST, payment_channel ASC NULLS FIRST,
                                                payment_status ASC NULLS FIRST) AS rn
          FROM payments p
          WHERE payment_amount > 0 AND loaded_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
            AND installment_id IN (SELECT installment_id FROM installments WHERE installment_id IS NOT NULL)) x
    WHERE rn = 1
),
settled AS (
    SELECT * FROM stg_payments WHERE NOT is_reversed AND NOT is_pending
),
paid AS (
    SELECT installment_id, sum(payment_amount) AS total_paid FROM settled GROUP BY installment_id
),
balances AS (
    SELECT i.installment_id, i.loan_id, i.due_date, i.installment_status, i.total_due,
           CAST(coalesce(p.total_paid, 0) AS DECIMAL(38,2)) AS total_paid,
           CAST(CASE WHEN i.total_due IS NOT NULL
                     THEN greatest(i.total_due - coalesce(p.total_paid, 0), 0) END AS DECIMAL(38,2)) AS balance
    FROM stg_installments i LEFT JOIN paid p ON i.installment_id = p.installment_id
),
loan_figures AS (
    SELECT loan_id,
           count(*) FILTER (WHERE installment_status = 'LATE') AS late_installments,
           max(CASE WHEN installment_status = 'LATE' THEN date_diff('day', due_date, current_date) ELSE 0 END)
               AS days_overdue,
           sum(CASE WHEN installment_status IN ('LATE', 'DUE', 'PARTIAL') THEN balance ELSE 0 END) AS outstanding,
           sum(CASE WHEN installment_status = 'PAID' THEN total_due ELSE 0 END) AS recovered
    FROM balances GROUP BY loan_id
),
delinquency AS (
    SELECT l.loan_id, l.customer_id, l.origination_date, l.loan_cohort, l.principal_amount, l.loan_status,
           c.segment, c.city,
           CASE WHEN l.loan_status = 'DEFAULT' OR coalesce(f.late_installments, 0) > 0
                THEN 'DELINQUENT' ELSE 'CURRENT' END AS portfolio_state,
           CAST(CASE WHEN f.loan_id IS NULL THEN 0 ELSE f.days_overdue END AS BIGINT) AS days_overdue,
           CAST(CASE WHEN f.loan_id IS NULL THEN 0 ELSE f.outstanding END AS DECIMAL(38,2)) AS outstanding
    FROM stg_loans l
    JOIN stg_customers c ON l.customer_id = c.customer_id
    LEFT JOIN loan_figures f ON l.loan_id = f.loan_id
    WHERE l.is_valid AND l.loan_status <> 'CLOSED' AND c.is_valid
),
arrears AS (
    SELECT l.loan_id, l.customer_id, c.full_name AS customer_name, c.city, c.segment, l.product_type,
           l.loan_cohort AS cohort, l.origination_date AS disbursement_date, l.principal_amount, l.loan_status,
           CAST(f.late_installments AS BIGINT) AS late_installments,
           CAST(f.days_overdue AS BIGINT) AS days_overdue,
           CAST(f.outstanding AS DECIMAL(38,2)) AS outstanding,
           CAST(f.recovered AS DECIMAL(38,2)) AS recovered
    FROM stg_loans l
    JOIN stg_customers c ON l.customer_id = c.customer_id
    JOIN loan_figures f ON l.loan_id = f.loan_id
    WHERE l.is_valid AND l.loan_status <> 'CLOSED' AND (l.loan_status = 'DEFAULT' OR f.late_installments > 0)
),
stg_snapshots AS (
    SELECT *, CASE WHEN loan_status = 'CLOSED' THEN 'CLOSED' WHEN days_past_due = 0 THEN '0' WHEN days_past_due <= 30 THEN '1-30'
                   WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' ELSE '91+' END AS dpd_bucket
    FROM (SELECT loan_id, strftime(snapshot_date, '%Y-%m') AS snapshot_month, snapshot_date, principal_balance,
                 upper(regexp_replace(loan_status, '^[WS]+|[WS]+$', '', 'g')) AS loan_status,
                 greatest(coalesce(snapshot_date - oldest_missed_due_date, 0), 0) AS days_past_due,
                 year(snapshot_date) * 12 + month(snapshot_date) AS month_no,
                 row_number() OVER (PARTITION BY loan_id, strftime(snapshot_date, '%Y-%m')
                                    ORDER BY loaded_at DESC NULLS LAST, snapshot_date, loan_status ASC NULLS FIRST,
                                             oldest_missed_due_date ASC NULLS FIRST, principal_balance ASC NULLS FIRST) AS rn
          FROM loan_snapshots WHERE loan_id IS NOT NULL AND snapshot_date IS NOT NULL) x
    WHERE rn = 1
)
