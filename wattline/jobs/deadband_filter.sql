-- Per device in (ts, id) order keep the first sample and those moving more than 5 from the last kept one.
WITH RECURSIVE s AS (
    SELECT DISTINCT ON (id) * EXCLUDE (ts), ts AT TIME ZONE 'UTC' AS ts FROM hw_samples
), e AS (
    SELECT s.*,
           floor((CASE
                    WHEN contains(lower(cpu_model), 'intel') AND (contains(lower(cpu_model), 'i9') OR contains(lower(cpu_model), 'xeon')) THEN 15 + 2 * n
                    WHEN contains(lower(cpu_model), 'intel') AND contains(lower(cpu_model), 'i7') THEN 12 + 1.5 * n
                    WHEN contains(lower(cpu_model), 'intel') AND contains(lower(cpu_model), 'i5') THEN 10 + 1.2 * n
                    WHEN contains(lower(cpu_model), 'intel') THEN 8 + 1 * n
                    WHEN contains(lower(cpu_model), 'amd') AND (contains(lower(cpu_model), 'ryzen 9') OR contains(lower(cpu_model), 'threadripper')) THEN 15 + 1.8 * n
                    WHEN contains(lower(cpu_model), 'amd') AND contains(lower(cpu_model), 'ryzen 7') THEN 12 + 1.4 * n
                    WHEN contains(lower(cpu_model), 'amd') AND contains(lower(cpu_model), 'ryzen 5') THEN 10 + 1.2 * n
                    WHEN contains(lower(cpu_model), 'amd') THEN 8 + 1 * n
                    ELSE 10 + 1 * n END
                  + p / 100 * CASE
                    WHEN contains(lower(cpu_model), 'intel') AND (contains(lower(cpu_model), 'i9') OR contains(lower(cpu_model), 'xeon')) THEN 50 + 5 * n
                    WHEN contains(lower(cpu_model), 'intel') AND contains(lower(cpu_model), 'i7') THEN 35 + 4 * n
                    WHEN contains(lower(cpu_model), 'intel') AND contains(lower(cpu_model), 'i5') THEN 25 + 3 * n
                    WHEN contains(lower(cpu_model), 'intel') THEN 20 + 2.5 * n
                    WHEN contains(lower(cpu_model), 'amd') AND (contains(lower(cpu_model), 'ryzen 9') OR contains(lower(cpu_model), 'threadripper')) THEN 45 + 4.5 * n
                    WHEN contains(lower(cpu_model), 'amd') AND contains(lower(cpu_model), 'ryzen 7') THEN 30 + 3.5 * n
                    WHEN contains(lower(cpu_model), 'amd') AND contains(lower(cpu_model), 'ryzen 5') THEN 25 + 3 * n
                    WHEN contains(lower(cpu_model), 'amd') THEN 20 + 2.5 * n
                    ELSE 25 + 3 * n END) * 100 + 0.5) / 100 AS cpu_w,
           coalesce(gpu_measured_watt, floor((CASE
                    WHEN contains(lower(gpu_model), 'mx250') THEN 5 + u / 100 * (25 - 5)
                    WHEN contains(lower(gpu_model), 'rtx') AND contains(lower(gpu_model), '4090') THEN 50 + u / 100 * (450 - 50)
                    WHEN contains(lower(gpu_model), 'rtx') AND contains(lower(gpu_model), '4080') THEN 40 + u / 100 * (320 - 40)
                    WHEN contains(lower(gpu_model), 'rtx') AND contains(lower(gpu_model), '4070') THEN 30 + u / 100 * (200 - 30)
                    WHEN contains(lower(gpu_model), 'rtx') THEN 25 + u / 100 * (250 - 25)
                    WHEN contains(lower(gpu_model), 'gtx') THEN 15 + u / 100 * (180 - 15)
                    ELSE 10 + u / 100 * (75 - 10) END) * 100 + 0.5) / 100) AS gpu_w,
           floor(memory_used_bytes / 1048576.0 * 100 + 0.5) / 100 AS mem_mb
    FROM (SELECT *, coalesce(cpu_count, 4)::DOUBLE AS n, coalesce(cpu_percent, 0.0) AS p,
                 coalesce(gpu_usage_percent, 0.0) AS u FROM s) s
), sy AS (
    SELECT e.*, floor((cpu_w + gpu_w + 3.5 * coalesce(mem_mb, 0.0) / 1024 + 35) * 1.11 * 100 + 0.5) / 100 AS sys_w
    FROM e
), cap AS (
    SELECT sy.*,
           CASE WHEN cpu_w > 125 THEN 125.0 ELSE cpu_w END AS cpu_c,
           CASE WHEN gpu_w > 500 THEN 500.0 ELSE gpu_w END AS gpu_c,
           greatest(CASE WHEN sys_w > 800 THEN 800.0 ELSE sys_w END,
                    (CASE WHEN cpu_w > 125 THEN 125.0 ELSE cpu_w END) + (CASE WHEN gpu_w > 500 THEN 500.0 ELSE gpu_w END) + 20) AS sys_c
    FROM sy
), f AS (
    SELECT id, device_id, ts, cpu_w, gpu_w, mem_mb,
           row_number() OVER (PARTITION BY device_id ORDER BY ts, id) AS rn
    FROM cap
), r AS (
    SELECT device_id, rn, id, ts, cpu_w AS bc, gpu_w AS bg, mem_mb AS bm, true AS kept FROM f WHERE rn = 1
    UNION ALL
    SELECT f.device_id, f.rn, f.id, f.ts,
           CASE WHEN coalesce(abs(f.cpu_w - r.bc) > 5 OR abs(f.gpu_w - r.bg) > 5 OR abs(f.mem_mb - r.bm) > 5, false)
                THEN f.cpu_w ELSE r.bc END,
           CASE WHEN coalesce(abs(f.cpu_w - r.bc) > 5 OR abs(f.gpu_w - r.bg) > 5 OR abs(f.mem_mb - r.bm) > 5, false)
                THEN f.gpu_w ELSE r.bg END,
           CASE WHEN coalesce(abs(f.cpu_w - r.bc) > 5 OR abs(f.gpu_w - r.bg) > 5 OR abs(f.mem_mb - r.bm) > 5, false)
                THEN f.mem_mb ELSE r.bm END,
           coalesce(abs(f.cpu_w - r.bc) > 5 OR abs(f.gpu_w - r.bg) > 5 OR abs(f.mem_mb - r.bm) > 5, false)
    FROM r JOIN f ON f.device_id = r.device_id AND f.rn = r.rn + 1
)
SELECT id, device_id, ts FROM r WHERE kept ORDER BY id
