-- The newest forecast of any version beside the mean actual watts of the minute it starts.
WITH r AS (SELECT id, CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts, system_power_watt AS power_w FROM energy_cleaned), last AS (
    SELECT * FROM forecasts ORDER BY timestamp_to DESC, created_at DESC, model_version DESC LIMIT 1
), a AS (
    SELECT avg(power_w) AS actual_power_w FROM r, last
    WHERE ts IS NOT NULL AND power_w IS NOT NULL AND date_trunc('minute', ts) = last.timestamp_from AT TIME ZONE 'UTC'
)
SELECT coalesce((SELECT timestamp_to AT TIME ZONE 'UTC' FROM last), TIMESTAMP '2026-03-01 12:00:00') AS ts,
       (SELECT model_version FROM last) AS model_version,
       (SELECT predicted_power_w FROM last) AS predicted_power_w,
       (SELECT predicted_co2_kg FROM last) AS predicted_co2_kg,
       (SELECT predicted_power_w / 1000 / 60 FROM last) AS predicted_kwh,
       a.actual_power_w, a.actual_power_w / 1000 / 60 AS actual_kwh, a.actual_power_w / 1000 / 60 * 0.502 AS actual_co2_kg
FROM a
