-- Daily fleet CO2 and forecast error: actual minute means joined to the
-- current lstm_v1 forecast whose timestamp_from starts the minute.
WITH r AS (
    SELECT CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
                THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$')
                          THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                          ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts,
           system_power_watt AS power_w
    FROM energy_cleaned
), a AS (
    SELECT date_trunc('minute', ts) AS ts, avg(power_w) AS actual_power_w
    FROM r
    WHERE ts IS NOT NULL AND power_w IS NOT NULL
      AND ts >= TIMESTAMP '2026-02-02 00:00:00' AND ts < TIMESTAMP '2026-03-02 00:00:00'
    GROUP BY 1
), f AS (
    SELECT timestamp_from AT TIME ZONE 'UTC' AS ts, predicted_power_w, predicted_co2_kg
    FROM (SELECT *, row_number() OVER (PARTITION BY timestamp_to, model_version
                                       ORDER BY created_at DESC, predicted_power_w DESC NULLS LAST) AS rn
          FROM forecasts WHERE model_version = 'lstm_v1')
    WHERE rn = 1 AND predicted_power_w IS NOT NULL
), j AS (
    SELECT a.ts, actual_power_w, predicted_power_w,
           actual_power_w / 1000 / 60 AS actual_kwh, predicted_power_w / 1000 / 60 AS predicted_kwh,
           actual_power_w / 1000 / 60 * 0.502 AS actual_co2_kg, predicted_co2_kg,
           abs(actual_power_w - predicted_power_w) AS abs_err,
           abs(actual_power_w - predicted_power_w) * abs(actual_power_w - predicted_power_w) AS sq_err,
           CASE WHEN actual_power_w <> 0 THEN abs(actual_power_w - predicted_power_w) / actual_power_w * 100 END AS ape
    FROM a JOIN f ON a.ts = f.ts
), d AS (
    SELECT date_trunc('day', ts) AS "timestamp",
           avg(actual_power_w) AS actual_power_w, avg(predicted_power_w) AS predicted_power_w,
           sum(actual_co2_kg) AS actual_co2_kg, sum(predicted_co2_kg) AS predicted_co2_kg,
           sum(actual_kwh) AS actual_kwh, sum(predicted_kwh) AS predicted_kwh,
           avg(abs_err) AS avg_mae_w, sqrt(avg(sq_err)) AS avg_rmse_w, avg(ape) AS avg_mape_w
    FROM j GROUP BY 1
), g AS (
    SELECT unnest(generate_series((SELECT min("timestamp") FROM d), (SELECT max("timestamp") FROM d),
                                  INTERVAL 1 DAY)) AS "timestamp"
)
SELECT g."timestamp", d.actual_power_w, d.predicted_power_w,
       coalesce(d.actual_co2_kg, 0) AS actual_co2_kg, coalesce(d.predicted_co2_kg, 0) AS predicted_co2_kg,
       coalesce(d.actual_kwh, 0) AS actual_kwh, coalesce(d.predicted_kwh, 0) AS predicted_kwh,
       d.avg_mae_w, d.avg_rmse_w, d.avg_mape_w
FROM g LEFT JOIN d ON g."timestamp" = d."timestamp"
ORDER BY 1
