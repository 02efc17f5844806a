-- Per device and Asia/Taipei day: kWh inside and outside the class periods.
WITH r AS (
    SELECT device_id, CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts, coalesce(system_power_watt / 1000 / 60, 0.0) AS kwh FROM energy_raw
), s AS (
    SELECT device_id, CAST(timezone('Asia/Taipei', timezone('UTC', ts)) AS DATE) AS local_date, kwh, (epoch_us(timezone('UTC', ts) AT TIME ZONE 'Asia/Taipei') % 86400000000 BETWEEN 29400000000 AND 32400000000 OR epoch_us(timezone('UTC', ts) AT TIME ZONE 'Asia/Taipei') % 86400000000 BETWEEN 33000000000 AND 36000000000 OR epoch_us(timezone('UTC', ts) AT TIME ZONE 'Asia/Taipei') % 86400000000 BETWEEN 36600000000 AND 39600000000 OR epoch_us(timezone('UTC', ts) AT TIME ZONE 'Asia/Taipei') % 86400000000 BETWEEN 40200000000 AND 43200000000 OR epoch_us(timezone('UTC', ts) AT TIME ZONE 'Asia/Taipei') % 86400000000 BETWEEN 48300000000 AND 51300000000 OR epoch_us(timezone('UTC', ts) AT TIME ZONE 'Asia/Taipei') % 86400000000 BETWEEN 51600000000 AND 54600000000 OR epoch_us(timezone('UTC', ts) AT TIME ZONE 'Asia/Taipei') % 86400000000 BETWEEN 55200000000 AND 58200000000 OR epoch_us(timezone('UTC', ts) AT TIME ZONE 'Asia/Taipei') % 86400000000 BETWEEN 58500000000 AND 61500000000) AS ins
    FROM r WHERE ts IS NOT NULL AND device_id IS NOT NULL
)
SELECT device_id, local_date, sum(CASE WHEN ins THEN kwh ELSE 0.0 END) AS in_schedule_kwh,
       sum(CASE WHEN ins THEN 0.0 ELSE kwh END) AS off_schedule_kwh, count(*) AS readings
FROM s GROUP BY 1, 2 ORDER BY 1, 2
