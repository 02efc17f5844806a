-- Registered devices that are active or whose MAC appears in a request header.
WITH seen AS (
    SELECT DISTINCT replace(upper(mac_address), '-', ':') AS mac
    FROM reading_posts WHERE mac_address IS NOT NULL AND mac_address <> ''
)
SELECT d.id, d.mac_address, d.device_name, d.user_name, d.is_active, seen.mac IS NOT NULL AS seen_in_requests
FROM authorized_devices d LEFT JOIN seen ON d.mac_address = seen.mac
WHERE coalesce(d.is_active, false) OR seen.mac IS NOT NULL
ORDER BY d.id
