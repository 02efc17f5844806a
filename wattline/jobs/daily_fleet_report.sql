-- Per Asia/Taipei day and location: energy, CO2, mean and peak watts, devices, anomalies.
WITH r AS (SELECT *, CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts FROM energy_cleaned)
SELECT CAST(timezone('Asia/Taipei', timezone('UTC', ts)) AS DATE) AS local_date, location,
       coalesce(sum(system_power_watt / 1000 / 60), 0.0) AS total_kwh,
       coalesce(sum(system_power_watt / 1000 / 60 * 0.502), 0.0) AS total_co2_kg,
       avg(system_power_watt) AS mean_power_w, max(system_power_watt) AS peak_power_w,
       count(DISTINCT device_id) AS devices, count(*) FILTER (WHERE is_anomaly) AS anomalies
FROM r WHERE ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
