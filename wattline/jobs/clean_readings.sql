-- Raw readings with GPU models equal to 'unknown' in any case renamed and null measures set to 0.
SELECT id, timestamp_utc,
       CASE WHEN lower(gpu_model) = 'unknown' THEN 'Generic GPU' ELSE gpu_model END AS gpu_model,
       coalesce(gpu_usage_percent, 0.0) AS gpu_usage_percent, coalesce(gpu_power_watt, 0.0) AS gpu_power_watt,
       coalesce(cpu_power_watt, 0.0) AS cpu_power_watt, coalesce(memory_used_mb, 0.0) AS memory_used_mb,
       coalesce(disk_read_mb_s, 0.0) AS disk_read_mb_s, coalesce(disk_write_mb_s, 0.0) AS disk_write_mb_s,
       coalesce(system_power_watt, 0.0) AS system_power_watt,
       device_id, user_id, agent_version, os_type, os_version, location
FROM energy_raw ORDER BY id
