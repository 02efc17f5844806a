-- Off-schedule samples are kept after input activity since the previous off-schedule sample.
WITH RECURSIVE s AS (
    SELECT DISTINCT ON (id) id, device_id, ts AT TIME ZONE 'UTC' AS ts, coalesce(user_active, false) AS act,
           epoch_us(ts AT TIME ZONE 'Asia/Taipei') % 86400000000 AS tod
    FROM hw_samples
), f AS (
    SELECT id, device_id, ts, act,
           (tod BETWEEN 29400000000 AND 32400000000 OR tod BETWEEN 33000000000 AND 36000000000
            OR tod BETWEEN 36600000000 AND 39600000000 OR tod BETWEEN 40200000000 AND 43200000000
            OR tod BETWEEN 48300000000 AND 51300000000 OR tod BETWEEN 51600000000 AND 54600000000
            OR tod BETWEEN 55200000000 AND 58200000000 OR tod BETWEEN 58500000000 AND 61500000000) AS in_schedule,
           row_number() OVER (PARTITION BY device_id ORDER BY ts, id) AS rn
    FROM s
), r AS (
    SELECT device_id, rn, id, ts, in_schedule,
           in_schedule OR act AS kept,
           CASE WHEN in_schedule THEN act ELSE false END AS seen
    FROM f WHERE rn = 1
    UNION ALL
    SELECT f.device_id, f.rn, f.id, f.ts, f.in_schedule,
           f.in_schedule OR r.seen OR f.act,
           CASE WHEN f.in_schedule THEN r.seen OR f.act ELSE false END
    FROM r JOIN f ON f.device_id = r.device_id AND f.rn = r.rn + 1
)
SELECT id, device_id, ts, in_schedule FROM r WHERE kept ORDER BY id
