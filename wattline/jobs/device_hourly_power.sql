-- Per device: hourly mean watts from its first to last reading hour, empty hours forward-filled.
WITH r AS (
    SELECT device_id, CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts, system_power_watt AS power_w FROM energy_cleaned
), h AS (
    SELECT device_id, date_trunc('hour', ts) AS hour_start, avg(power_w) AS power_w, count(*) AS readings
    FROM r WHERE ts IS NOT NULL AND power_w IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2
), b AS (
    SELECT device_id, min(hour_start) AS lo, max(hour_start) AS hi FROM h GROUP BY 1
), g AS (
    SELECT device_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM b
), j AS (
    SELECT g.device_id, g.hour_start, coalesce(h.readings, 0) AS readings, h.power_w
    FROM g LEFT JOIN h ON g.device_id = h.device_id AND g.hour_start = h.hour_start
)
SELECT device_id, hour_start, readings,
       coalesce(power_w, last_value(power_w IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY hour_start
                                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS power_w,
       power_w IS NULL AS filled
FROM j ORDER BY device_id, hour_start
