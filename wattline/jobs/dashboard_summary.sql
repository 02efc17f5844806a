-- Headline counts as of 2026-03-01 12:00 UTC; 'today' is a text prefix on the stored event time.
SELECT (SELECT count(*) FROM energy_raw) AS total_readings,
       (SELECT count(DISTINCT device_id) FROM energy_raw) AS unique_devices,
       (SELECT count(*) FROM energy_raw WHERE starts_with(timestamp_utc, '2026-03-01')) AS readings_today,
       (SELECT count(*) FROM authorized_devices WHERE is_active) AS active_devices
