-- Readings that show a fault signature.
WITH specified AS (SELECT * FROM readings_with_status JOIN registered_machines USING (machine_id))
SELECT metric_id, machine_id, ts, 'temperature_spike' AS anomaly_type, status, temperature AS sensor_value
FROM specified WHERE temperature > max_temperature
UNION ALL
SELECT metric_id, machine_id, ts, 'vibration_anomaly', status, vibration
FROM specified WHERE vibration > max_vibration
UNION ALL
SELECT metric_id, machine_id, ts, 'pressure_drop', status, pressure
FROM specified WHERE status = 'running' AND pressure <= 0.6e0 * optimal_pressure
UNION ALL
SELECT
    metric_id, machine_id, ts, if(sensor = 'speed_rpm', 'speed_fluctuation', 'power_surge'),
    status, sensor_value
FROM envelope_violations WHERE sensor = 'speed_rpm' OR (sensor = 'power_consumption' AND sensor_value > high)
