-- Per device, its ten newest raw rows with Asia/Taipei local time, counts and first / last seen.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp_utc DESC NULLS LAST, id DESC) AS rk,
           count(*) OVER (PARTITION BY device_id) AS total_readings,
           CASE WHEN timestamp_utc = '' THEN NULL
                WHEN (CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END) IS NOT NULL
                THEN strftime(timezone('Asia/Taipei', timezone('UTC', CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END)), '%Y-%m-%d %H:%M:%S')
                ELSE timestamp_utc END AS local_time
    FROM energy_raw WHERE device_id IS NOT NULL
), t AS (SELECT * FROM r WHERE rk <= 10)
SELECT device_id, CAST(rk AS INTEGER) AS rank, id, local_time, system_power_watt, total_readings,
       max_by(local_time, rk) OVER (PARTITION BY device_id) AS first_seen,
       min_by(local_time, rk) OVER (PARTITION BY device_id) AS last_seen
FROM t ORDER BY device_id, rank
