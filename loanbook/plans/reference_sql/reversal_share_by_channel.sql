SELECT payment_channel, count(*) AS payment_count,
       count(*) FILTER (WHERE is_reversed) AS reversed_count,
       count(*) FILTER (WHERE is_pending) AS pending_count,
       count(*) FILTER (WHERE is_reversed IS NULL) AS unflagged_count,
       CAST((2 * CAST(count(*) FILTER (WHERE is_reversed) AS HUGEINT) * 10000 + count(*)) // (2 * count(*))
            AS DOUBLE) / 100 AS reversed_pct
FROM stg_payments GROUP BY payment_channel
