-- Interpolated p20 and p80 of watts over the 30 days up to 2026-03-01 12:00 UTC; 100 and 400 when empty.
WITH r AS (SELECT id, CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts, system_power_watt AS power_w FROM energy_cleaned)
SELECT coalesce(quantile_cont(power_w, 0.2), 100.0) AS p20, coalesce(quantile_cont(power_w, 0.8), 400.0) AS p80
FROM r WHERE ts IS NOT NULL AND power_w IS NOT NULL
  AND ts >= TIMESTAMP '2026-03-01 12:00:00' - INTERVAL 30 DAYS AND ts <= TIMESTAMP '2026-03-01 12:00:00'
