-- The feature table for fault models.
SELECT
    metric_id, machine_id, ts, status, is_anomaly,
    if(operating_hours > 168, 1, operating_hours / 168) AS wear,
    temperature / nullif(max_temperature, 0) AS temperature_ratio,
    vibration / nullif(max_vibration, 0) AS vibration_ratio,
    speed_rpm / nullif(rated_speed, 0) AS speed_ratio,
    pressure / nullif(optimal_pressure, 0) AS pressure_ratio,
    lag(temperature) OVER history AS temperature_lag,
    avg(temperature) OVER recent AS temperature_mean,
    stddev_samp(temperature) OVER recent AS temperature_std,
    lag(vibration) OVER history AS vibration_lag,
    avg(vibration) OVER recent AS vibration_mean,
    stddev_samp(vibration) OVER recent AS vibration_std,
    lag(speed_rpm::DOUBLE) OVER history AS speed_rpm_lag,
    avg(speed_rpm) OVER recent AS speed_rpm_mean,
    stddev_samp(speed_rpm) OVER recent AS speed_rpm_std,
    lag(pressure) OVER history AS pressure_lag,
    avg(pressure) OVER recent AS pressure_mean,
    stddev_samp(pressure) OVER recent AS pressure_std,
    lag(power_consumption) OVER history AS power_consumption_lag,
    avg(power_consumption) OVER recent AS power_consumption_mean,
    stddev_samp(power_consumption) OVER recent AS power_consumption_std
FROM readings_with_status
JOIN reading_labels USING (metric_id, machine_id, ts)
LEFT JOIN registered_machines USING (machine_id)
WINDOW
    history AS (PARTITION BY machine_id ORDER BY ts, metric_id),
    recent AS (PARTITION BY machine_id ORDER BY ts, metric_id ROWS 11 PRECEDING)
