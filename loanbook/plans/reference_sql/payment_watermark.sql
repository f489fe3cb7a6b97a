SELECT coalesce(max(raw_loaded_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS high_watermark FROM stg_payments
