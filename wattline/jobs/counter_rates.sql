-- Disk MB/s between consecutive distinct samples of a device, memory in MB.
WITH s AS (
    SELECT DISTINCT ON (id) id, device_id, ts AT TIME ZONE 'UTC' AS ts, disk_read_bytes, disk_write_bytes,
           memory_used_bytes
    FROM hw_samples
), w AS (
    SELECT *, lag(ts) OVER o AS pts, lag(disk_read_bytes) OVER o AS pr, lag(disk_write_bytes) OVER o AS pw
    FROM s WINDOW o AS (PARTITION BY device_id ORDER BY ts, id)
)
SELECT id, device_id, ts,
       CASE WHEN pr IS NOT NULL AND disk_read_bytes IS NOT NULL AND disk_read_bytes >= pr
                 AND (epoch_us(ts) - epoch_us(pts)) > 0
            THEN floor((disk_read_bytes - pr) / 1048576.0 / ((epoch_us(ts) - epoch_us(pts)) / 1000000.0) * 100 + 0.5) / 100
       END AS disk_read_mb_s,
       CASE WHEN pw IS NOT NULL AND disk_write_bytes IS NOT NULL AND disk_write_bytes >= pw
                 AND (epoch_us(ts) - epoch_us(pts)) > 0
            THEN floor((disk_write_bytes - pw) / 1048576.0 / ((epoch_us(ts) - epoch_us(pts)) / 1000000.0) * 100 + 0.5) / 100
       END AS disk_write_mb_s,
       floor(memory_used_bytes / 1048576.0 * 100 + 0.5) / 100 AS memory_used_mb
FROM w ORDER BY id
