-- Each reading against its machine's specification.
SELECT
    metric_id, machine_id, ts, machine_type IS NOT NULL AS is_registered, machine_type, line_name,
    max_temperature, max_vibration, max_pressure,
    temperature - optimal_temperature AS temperature_dev, vibration - optimal_vibration AS vibration_dev,
    pressure - optimal_pressure AS pressure_dev, speed_rpm::BIGINT - rated_speed AS speed_dev
FROM clean_readings LEFT JOIN registered_machines USING (machine_id)
