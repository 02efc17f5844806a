-- Non-null readings with 2026-02-16 <= ts < 2026-02-23 (UTC).
WITH r AS (SELECT id, CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts, system_power_watt AS power_w FROM energy_cleaned)
SELECT id, ts, power_w FROM r
WHERE ts IS NOT NULL AND power_w IS NOT NULL
  AND ts >= TIMESTAMP '2026-02-16 00:00:00' AND ts < TIMESTAMP '2026-02-23 00:00:00'
ORDER BY id
