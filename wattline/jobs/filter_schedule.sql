-- Whether the Asia/Taipei time of day of each distinct sample lies in a class period.
WITH s AS (
    SELECT DISTINCT ON (id) id, ts AT TIME ZONE 'UTC' AS ts,
           epoch_us(ts AT TIME ZONE 'Asia/Taipei') % 86400000000 AS tod
    FROM hw_samples
)
SELECT id, ts,
       (tod BETWEEN 29400000000 AND 32400000000 OR tod BETWEEN 33000000000 AND 36000000000
        OR tod BETWEEN 36600000000 AND 39600000000 OR tod BETWEEN 40200000000 AND 43200000000
        OR tod BETWEEN 48300000000 AND 51300000000 OR tod BETWEEN 51600000000 AND 54600000000
        OR tod BETWEEN 55200000000 AND 58200000000 OR tod BETWEEN 58500000000 AND 61500000000) AS in_schedule
FROM s ORDER BY id
