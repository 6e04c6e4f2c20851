-- One row per reading and sensor that has a value.
SELECT metric_id, machine_id, ts, status, operating_hours, sensor, sensor_value
FROM (SELECT * REPLACE (speed_rpm::DOUBLE AS speed_rpm) FROM readings_with_status)
UNPIVOT (sensor_value FOR sensor IN (temperature, vibration, speed_rpm, pressure, power_consumption))
