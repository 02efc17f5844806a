-- Per device and UTC calendar month: energy, power, CO2 and CPU / GPU shares of system watts.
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
SELECT device_id, 'month' AS period_type, date_trunc('month', ts) AS period_start,
       date_trunc('month', ts) + INTERVAL 1 MONTH AS period_end,
       sum(system_power_watt / 1000 / 60) AS total_energy_kwh, avg(system_power_watt) AS average_power_watt,
       max(system_power_watt) AS peak_power_watt, sum(total_co2_kg) AS total_co2_kg,
       sum(total_co2_kg) / count(DISTINCT CAST(ts AS DATE)) AS daily_average_co2_kg,
       CASE WHEN sum(system_power_watt / 1000 / 60) <> 0 THEN sum(total_co2_kg) / sum(system_power_watt / 1000 / 60) END AS co2_per_kwh,
       CASE WHEN sum(system_power_watt) <> 0 THEN sum(cpu_power_watt) / sum(system_power_watt) * 100 END AS cpu_contribution_percent,
       CASE WHEN sum(system_power_watt) <> 0 THEN sum(gpu_power_watt) / sum(system_power_watt) * 100 END AS gpu_contribution_percent,
       CAST(NULL AS DOUBLE) AS efficiency_score
FROM l GROUP BY device_id, date_trunc('month', ts) ORDER BY 1, 3
