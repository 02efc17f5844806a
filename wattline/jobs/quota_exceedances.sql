-- Final kWh, readings, devices and alert level per user and Asia/Taipei day.
WITH r AS (
    SELECT user_id, device_id, CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts, coalesce(system_power_watt / 1000 / 60, 0.0) AS kwh FROM energy_raw
)
SELECT user_id, CAST(timezone('Asia/Taipei', timezone('UTC', ts)) AS DATE) AS local_date, sum(kwh) AS total_kwh, count(*) AS readings,
       count(DISTINCT device_id) AS devices,
       CASE WHEN sum(kwh) / 100.0 * 100 >= 100 THEN 'exceeded' WHEN sum(kwh) / 100.0 * 100 >= 95 THEN 'critical'
            WHEN sum(kwh) / 100.0 * 100 >= 80 THEN 'warning' ELSE 'normal' END AS alert_level
FROM r WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
