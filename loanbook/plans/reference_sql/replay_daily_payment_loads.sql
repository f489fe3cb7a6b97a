WITH eligible AS (
    SELECT payment_id, loaded_at, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day
    FROM payments p
    WHERE payment_amount > 0 AND loaded_at IS NOT NULL
      AND installment_id IN (SELECT installment_id FROM installments WHERE installment_id IS NOT NULL)
),
first_days AS (SELECT payment_id, min(load_day) AS first_day FROM eligible GROUP BY payment_id),
per_day AS (
    SELECT e.load_day,
           count(DISTINCT e.payment_id) FILTER (WHERE e.load_day = f.first_day) AS new_count,
           count(DISTINCT e.payment_id) FILTER (WHERE e.load_day > f.first_day) AS updated_count,
           max(e.loaded_at) AS day_watermark
    FROM eligible e JOIN first_days f ON e.payment_id = f.payment_id
    GROUP BY e.load_day
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)),
                                       max(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)),
                                       INTERVAL 1 DAY)) AS DATE) AS load_day
    FROM payments WHERE loaded_at IS NOT NULL
)
SELECT c.load_day,
       coalesce(max(d.day_watermark) OVER w, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS high_watermark,
       CAST(sum(coalesce(d.new_count, 0)) OVER w AS BIGINT) AS staged_count,
       CAST(coalesce(d.new_count, 0) AS BIGINT) AS new_count,
       CAST(coalesce(d.updated_count, 0) AS BIGINT) AS updated_count
FROM calendar c LEFT JOIN per_day d ON c.load_day = d.load_day
WINDOW w AS (ORDER BY c.load_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
