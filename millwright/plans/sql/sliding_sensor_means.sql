-- Five-minute means per machine, starting at every minute.
SELECT
    machine_id, date_trunc('minute', ts) - to_minutes(back) AS window_start, count(*) AS readings,
    avg(temperature) AS temperature_mean, avg(vibration) AS vibration_mean,
    avg(speed_rpm) AS speed_rpm_mean, avg(pressure) AS pressure_mean,
    avg(power_consumption) AS power_consumption_mean
FROM clean_readings, range(5) steps (back)
GROUP BY ALL
