-- Fleet-wide mean watts per UTC minute from the first to the last reading, empty minutes null.
WITH r AS (SELECT id, CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts, system_power_watt AS power_w FROM energy_cleaned), m AS (
    SELECT date_trunc('minute', ts) AS bucket_start, avg(power_w) AS power_w, count(*) AS readings
    FROM r WHERE ts IS NOT NULL AND power_w IS NOT NULL GROUP BY 1
), g AS (
    SELECT unnest(generate_series((SELECT min(bucket_start) FROM m), (SELECT max(bucket_start) FROM m),
                                  INTERVAL 1 MINUTE)) AS bucket_start
), s AS (
    SELECT g.bucket_start, m.power_w, coalesce(m.readings, 0) AS readings FROM g LEFT JOIN m USING (bucket_start)
)
SELECT bucket_start, power_w, readings FROM s ORDER BY bucket_start
