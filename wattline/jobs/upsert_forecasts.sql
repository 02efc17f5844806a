-- Forecasts created from 2026-02-20 replace or add to the current rows created before it.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY timestamp_to, model_version
                                     ORDER BY created_at DESC, predicted_power_w DESC NULLS LAST) AS rn
        FROM forecasts WHERE created_at < TIMESTAMPTZ '2026-02-20 00:00:00+00') WHERE rn = 1),
new AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY timestamp_to, model_version
                                     ORDER BY created_at DESC, predicted_power_w DESC NULLS LAST) AS rn
        FROM forecasts WHERE created_at >= TIMESTAMPTZ '2026-02-20 00:00:00+00') WHERE rn = 1),
merged AS (
    SELECT * FROM cur WHERE NOT EXISTS (
        SELECT 1 FROM new WHERE new.timestamp_to = cur.timestamp_to AND new.model_version = cur.model_version)
    UNION ALL SELECT * FROM new
)
SELECT timestamp_to AT TIME ZONE 'UTC' AS timestamp_to, model_version, timestamp_from AT TIME ZONE 'UTC' AS timestamp_from,
       horizon_steps, predicted_power_w, predicted_co2_kg, recommended_strategy
FROM merged ORDER BY timestamp_to, model_version
