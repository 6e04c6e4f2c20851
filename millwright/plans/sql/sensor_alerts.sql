-- Temperatures and vibrations near or above the machine's limit.
WITH limited AS (
    SELECT *, CASE sensor
        WHEN 'temperature' THEN max_temperature WHEN 'vibration' THEN max_vibration
    END AS max_value
    FROM sensor_values JOIN registered_machines USING (machine_id)
)
SELECT
    metric_id, machine_id, ts, sensor,
    if(sensor_value > max_value, 'critical', 'warning') AS alert_level, sensor_value, max_value
FROM limited
WHERE sensor_value > max_value OR sensor_value >= if(sensor = 'temperature', 0.85e0, 0.80e0) * max_value
