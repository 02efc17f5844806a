-- Raw readings stored more than ten minutes after their event time.
WITH r AS (SELECT id, device_id, CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts, created_at AT TIME ZONE 'UTC' AS created_at FROM energy_raw)
SELECT id, device_id, ts, created_at, (epoch_us(created_at) - epoch_us(ts)) / 1000000.0 AS delay_seconds
FROM r WHERE ts IS NOT NULL AND (epoch_us(created_at) - epoch_us(ts)) / 1000000.0 > 600
ORDER BY id
