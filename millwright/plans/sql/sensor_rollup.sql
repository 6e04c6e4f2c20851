-- Sensor statistics per machine in windows of 1, 5 and 60 minutes.
WITH placed AS (
    SELECT
        * REPLACE (speed_rpm::DOUBLE AS speed_rpm),
        time_bucket(to_minutes(window_minutes), ts) AS window_start
    FROM clean_readings, (VALUES (1), (5), (60)) lengths (window_minutes)
)
SELECT
    window_minutes, machine_id, window_start, count(*) AS readings,
    count(temperature) AS temperature_count, sum(temperature) AS temperature_sum,
    avg(temperature) AS temperature_mean,
    min(temperature) AS temperature_min, max(temperature) AS temperature_max,
    count(vibration) AS vibration_count, sum(vibration) AS vibration_sum,
    avg(vibration) AS vibration_mean,
    min(vibration) AS vibration_min, max(vibration) AS vibration_max,
    count(speed_rpm) AS speed_rpm_count, sum(speed_rpm) AS speed_rpm_sum,
    avg(speed_rpm) AS speed_rpm_mean,
    min(speed_rpm) AS speed_rpm_min, max(speed_rpm) AS speed_rpm_max,
    count(pressure) AS pressure_count, sum(pressure) AS pressure_sum,
    avg(pressure) AS pressure_mean,
    min(pressure) AS pressure_min, max(pressure) AS pressure_max,
    count(power_consumption) AS power_consumption_count, sum(power_consumption) AS power_consumption_sum,
    avg(power_consumption) AS power_consumption_mean,
    min(power_consumption) AS power_consumption_min, max(power_consumption) AS power_consumption_max
FROM placed
GROUP BY ALL
