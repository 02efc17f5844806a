-- The first floor(0.8 n) sequences train, the rest validate.
WITH r AS (SELECT id, CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(timestamp_utc AS TIMESTAMP) END END AS ts, system_power_watt AS power_w FROM energy_cleaned), m AS (
    SELECT date_trunc('minute', ts) AS bucket_start, avg(power_w) AS power_w, count(*) AS readings
    FROM r WHERE ts IS NOT NULL AND power_w IS NOT NULL GROUP BY 1
), g AS (
    SELECT unnest(generate_series((SELECT min(bucket_start) FROM m), (SELECT max(bucket_start) FROM m),
                                  INTERVAL 1 MINUTE)) AS bucket_start
), s AS (
    SELECT g.bucket_start, m.power_w, coalesce(m.readings, 0) AS readings FROM g LEFT JOIN m USING (bucket_start)
), f AS (
    SELECT bucket_start,
           coalesce(power_w,
                    last_value(power_w IGNORE NULLS) OVER (ORDER BY bucket_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(power_w IGNORE NULLS) OVER (ORDER BY bucket_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS power_w
    FROM s
), ff AS (SELECT * FROM f WHERE power_w IS NOT NULL), p AS (
    SELECT bucket_start, power_w, row_number() OVER (ORDER BY bucket_start) - 1 AS pos FROM ff
), q AS (
    SELECT pos AS seq_index,
           lead(bucket_start, 72) OVER (ORDER BY pos) AS label_ts,
           list(power_w) OVER (ORDER BY pos ROWS BETWEEN CURRENT ROW AND 71 FOLLOWING) AS features,
           lead(power_w, 72) OVER (ORDER BY pos) AS label,
           lead(power_w, 73) OVER (ORDER BY pos) AS after
    FROM p
), seqs AS (SELECT seq_index, label_ts, features, label FROM q WHERE after IS NOT NULL)
SELECT seq_index, CASE WHEN seq_index < floor(0.8 * (SELECT count(*) FROM seqs)) THEN 'train' ELSE 'validation' END AS split
FROM seqs ORDER BY seq_index
