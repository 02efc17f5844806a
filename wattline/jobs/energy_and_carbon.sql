-- kWh and CO2 of one minute of each cleaned reading's system watts.
SELECT id, system_power_watt AS power_w, system_power_watt / 1000 * 1.0 / 60 AS kwh,
       system_power_watt / 1000 * 1.0 / 60 * 0.502 AS co2_kg
FROM energy_cleaned ORDER BY id
