-- The ten newest cleaned readings by stored event-time text (byte order), then id.
SELECT CAST(row_number() OVER (ORDER BY timestamp_utc DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       id, timestamp_utc, device_id, system_power_watt, is_anomaly
FROM energy_cleaned
ORDER BY timestamp_utc DESC NULLS LAST, id DESC
LIMIT 10
