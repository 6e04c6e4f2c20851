-- Readings with a machine and a time, each once, with finite values only.
SELECT DISTINCT ON (metric_id, machine_id, ts)
    metric_id, machine_id, ts,
    if(isfinite(temperature), temperature, NULL) AS temperature,
    if(isfinite(vibration), vibration, NULL) AS vibration,
    speed_rpm,
    if(isfinite(pressure), pressure, NULL) AS pressure,
    if(isfinite(power_consumption), power_consumption, NULL) AS power_consumption,
    if(isfinite(operating_hours), operating_hours, NULL) AS operating_hours
FROM sensor_metrics JOIN event_instants USING (event_time)
WHERE machine_id <> ''
