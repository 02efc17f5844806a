-- Per cleaned reading: CO2 of CPU, GPU and system watts with daily and monthly running totals per device.
WITH l AS (
    SELECT id AS energy_cleaned_id, device_id, timestamp_utc, ts, cpu_power_watt, gpu_power_watt, system_power_watt,
           cpu_power_watt / 1000 * 60 / 3600 * 0.502 AS cpu_co2_kg,
           gpu_power_watt / 1000 * 60 / 3600 * 0.502 AS gpu_co2_kg,
           system_power_watt / 1000 * 60 / 3600 * 0.502 AS system_co2_kg,
           system_power_watt / 1000 * 60 / 3600 * 0.502 AS total_co2_kg,
           0.502 AS emission_factor,
           sum(coalesce(system_power_watt / 1000 * 60 / 3600 * 0.502, 0.0))
               OVER (PARTITION BY device_id, CAST(ts AS DATE) ORDER BY ts, id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS daily_cumulative_co2_kg,
           sum(coalesce(system_power_watt / 1000 * 60 / 3600 * 0.502, 0.0))
               OVER (PARTITION BY device_id, date_trunc('month', ts) ORDER BY ts, id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS monthly_cumulative_co2_kg,
           60 AS calculation_interval_seconds
    FROM (SELECT *, CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts FROM energy_cleaned) c
    WHERE ts IS NOT NULL AND device_id IS NOT NULL
)
SELECT energy_cleaned_id, device_id, timestamp_utc, cpu_power_watt, gpu_power_watt, system_power_watt,
       cpu_co2_kg, gpu_co2_kg, system_co2_kg, total_co2_kg, emission_factor, daily_cumulative_co2_kg,
       monthly_cumulative_co2_kg, CAST(calculation_interval_seconds AS INTEGER) AS calculation_interval_seconds
FROM l ORDER BY energy_cleaned_id
