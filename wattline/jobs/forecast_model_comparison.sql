-- Daily error of each model version against the actual fleet minutes.
WITH r AS (SELECT id, CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts, system_power_watt AS power_w FROM energy_cleaned), a AS (
    SELECT date_trunc('minute', ts) AS ts, avg(power_w) AS actual_power_w
    FROM r WHERE ts IS NOT NULL AND power_w IS NOT NULL
      AND ts >= TIMESTAMP '2026-02-02 00:00:00' AND ts < TIMESTAMP '2026-03-02 00:00:00'
    GROUP BY 1
), f AS (
    SELECT timestamp_from AT TIME ZONE 'UTC' AS ts, timestamp_to AT TIME ZONE 'UTC' AS timestamp_to, model_version,
           predicted_power_w, predicted_co2_kg
    FROM (SELECT *, row_number() OVER (PARTITION BY timestamp_to, model_version
                                       ORDER BY created_at DESC, predicted_power_w DESC NULLS LAST) AS rn
          FROM forecasts)
    WHERE rn = 1 AND predicted_power_w IS NOT NULL
)
SELECT f.model_version, CAST(a.ts AS DATE) AS day, count(*) AS minutes,
       avg(abs(actual_power_w - predicted_power_w)) AS mae_w,
       sqrt(avg((actual_power_w - predicted_power_w) * (actual_power_w - predicted_power_w))) AS rmse_w,
       avg(CASE WHEN actual_power_w <> 0 THEN abs(actual_power_w - predicted_power_w) / actual_power_w * 100 END) AS mape_pct,
       sum(actual_power_w / 1000 / 60 * 0.502) AS actual_co2_kg, sum(predicted_co2_kg) AS predicted_co2_kg
FROM a JOIN f ON a.ts = f.ts GROUP BY 1, 2 ORDER BY 1, 2
