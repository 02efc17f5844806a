-- Error and CO2 per band of actual watts split at the interpolated p20 and p80 of the joined minutes.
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
), j AS (
    SELECT a.ts, actual_power_w, predicted_power_w,
           actual_power_w / 1000 / 60 AS actual_kwh, predicted_power_w / 1000 / 60 AS predicted_kwh,
           actual_power_w / 1000 / 60 * 0.502 AS actual_co2_kg, predicted_co2_kg,
           abs(actual_power_w - predicted_power_w) AS abs_err,
           abs(actual_power_w - predicted_power_w) * abs(actual_power_w - predicted_power_w) AS sq_err,
           CASE WHEN actual_power_w <> 0 THEN abs(actual_power_w - predicted_power_w) / actual_power_w * 100 END AS ape
    FROM a JOIN f ON a.ts = f.ts AND f.model_version = 'lstm_v1'
), t AS (
    SELECT quantile_cont(actual_power_w, 0.2) AS p20, quantile_cont(actual_power_w, 0.8) AS p80 FROM j
), b AS (
    SELECT j.*, t.p20, t.p80,
           CASE WHEN actual_power_w >= p80 THEN 'HIGH' WHEN actual_power_w <= p20 THEN 'LOW' ELSE 'MID' END AS band
    FROM j, t
)
SELECT band, avg(abs_err) AS "MAE_W", sqrt(avg(sq_err)) AS "RMSE_W", avg(ape) AS "MAPE_W",
       sum(predicted_co2_kg) AS pred_co2_sum, sum(actual_co2_kg) AS actual_co2_sum, any_value(p20) AS p20,
       any_value(p80) AS p80
FROM b GROUP BY band ORDER BY band
