-- Running kWh per user and Asia/Taipei day in (ts, id) order, graded against 100 kWh.
WITH r AS (
    SELECT id, user_id, CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts, coalesce(system_power_watt / 1000 / 60, 0.0) AS kwh FROM energy_raw
), q AS (
    SELECT id, user_id, CAST(timezone('Asia/Taipei', timezone('UTC', ts)) AS DATE) AS local_date,
           sum(kwh) OVER (PARTITION BY user_id, CAST(timezone('Asia/Taipei', timezone('UTC', ts)) AS DATE) ORDER BY ts, id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS daily_usage_kwh
    FROM r WHERE ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT id, user_id, local_date, daily_usage_kwh, 100.0 - daily_usage_kwh AS daily_remaining_kwh,
       daily_usage_kwh / 100.0 * 100 AS daily_percentage,
       CASE WHEN daily_usage_kwh / 100.0 * 100 >= 100 THEN 'exceeded'
            WHEN daily_usage_kwh / 100.0 * 100 >= 95 THEN 'critical'
            WHEN daily_usage_kwh / 100.0 * 100 >= 80 THEN 'warning' ELSE 'normal' END AS alert_level
FROM q ORDER BY id
