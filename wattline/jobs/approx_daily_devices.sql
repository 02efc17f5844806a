-- Readings and distinct devices and users per UTC day (exact counts).
WITH r AS (SELECT CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts, device_id, user_id FROM energy_raw)
SELECT CAST(ts AS DATE) AS day, count(*) AS readings, count(DISTINCT device_id) AS devices,
       count(DISTINCT user_id) AS users
FROM r WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
