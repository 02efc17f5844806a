-- Current forecasts graded against p20 / p80 of readings in the 30 days up to their start.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY timestamp_to, model_version
                                     ORDER BY created_at DESC, predicted_power_w DESC NULLS LAST) AS rn
        FROM forecasts WHERE true) WHERE rn = 1),
r AS (
    SELECT CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts, system_power_watt AS power_w FROM energy_cleaned
), pts AS (
    SELECT ts, power_w FROM r WHERE ts IS NOT NULL AND power_w IS NOT NULL
    UNION ALL
    SELECT DISTINCT timestamp_from AT TIME ZONE 'UTC', NULL FROM cur
), w AS (
    SELECT ts, power_w,
           quantile_cont(power_w, 0.2) OVER (ORDER BY ts RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS q20,
           quantile_cont(power_w, 0.8) OVER (ORDER BY ts RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS q80
    FROM pts
), th AS (
    SELECT DISTINCT ts AS at, coalesce(q20, 100.0) AS p20, coalesce(q80, 400.0) AS p80 FROM w WHERE power_w IS NULL
), g AS (
    SELECT cur.timestamp_to AT TIME ZONE 'UTC' AS timestamp_to, cur.model_version, cur.predicted_power_w, th.p20, th.p80,
           CASE WHEN predicted_power_w IS NULL THEN NULL WHEN predicted_power_w >= th.p80 THEN 'HIGH'
                WHEN predicted_power_w <= th.p20 THEN 'LOW' ELSE 'MID' END AS load_level
    FROM cur JOIN th ON cur.timestamp_from AT TIME ZONE 'UTC' = th.at
)
SELECT timestamp_to, model_version, predicted_power_w, p20, p80, load_level,
       CASE load_level WHEN 'HIGH' THEN 'High load expected; reduce consumption.'
                       WHEN 'MID' THEN 'Moderate load expected; keep watching.'
                       WHEN 'LOW' THEN 'Low load expected; a good time for heavy chores.' END AS summary,
       CASE load_level WHEN 'HIGH' THEN ['Limit GPU power', 'Move batch jobs off-peak', 'Stop background programs']
                       WHEN 'MID' THEN ['Keep monitoring']
                       WHEN 'LOW' THEN ['Run backups or model training now', 'Do scheduled maintenance'] END AS recommendations
FROM g ORDER BY timestamp_to, model_version
