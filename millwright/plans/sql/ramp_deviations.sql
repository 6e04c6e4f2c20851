-- Mean distance from the typical curve in each finished warm-up and cool-down.
WITH ramping AS (
    SELECT *, status = 'warmup' AS rising, if(rising, progress, 1 - progress) AS height
    FROM clean_readings
    JOIN state_progress USING (metric_id, machine_id, ts)
    JOIN state_intervals USING (machine_id, seq, status)
    JOIN registered_machines USING (machine_id)
    WHERE status IN ('warmup', 'cooldown') AND NOT is_open
)
SELECT
    machine_id, seq, status, count(*) AS readings,
    avg(temperature - 22.5 * (1 + height)) AS temperature_dev,
    avg(vibration - if(rising, 1 + 1.5 * height, 0.1 + 2 * height)) AS vibration_dev,
    avg(speed_rpm - if(rising, 0.5, 0.3) * height * rated_speed) AS speed_rpm_dev,
    avg(pressure - 1.8 - 4.2 * height) AS pressure_dev,
    avg(power_consumption - if(rising, 5 + 10 * height, 5 * height)) AS power_consumption_dev
FROM ramping
GROUP BY ALL
