-- Modified z-scores against the fault-free readings of the same machine and status.
WITH centred AS (
    SELECT *, median(if(is_anomaly, NULL, sensor_value)) OVER (
        PARTITION BY machine_id, status, sensor
    ) AS centre
    FROM sensor_values JOIN reading_labels USING (metric_id, machine_id, ts)
),
scored AS (
    SELECT
        metric_id, machine_id, ts, sensor,
        (sensor_value - centre) / nullif(1.4826 * median(
            if(is_anomaly, NULL, abs(sensor_value - centre))
        ) OVER (PARTITION BY machine_id, status, sensor), 0) AS z
    FROM centred
)
SELECT
    metric_id, machine_id, ts, status,
    max(z) FILTER (sensor = 'temperature') AS temperature_z,
    max(z) FILTER (sensor = 'vibration') AS vibration_z,
    max(z) FILTER (sensor = 'speed_rpm') AS speed_rpm_z,
    max(z) FILTER (sensor = 'pressure') AS pressure_z,
    max(z) FILTER (sensor = 'power_consumption') AS power_consumption_z,
    coalesce(max(abs(z)) > 3.5, false) AS is_outlier
FROM readings_with_status LEFT JOIN scored USING (metric_id, machine_id, ts)
GROUP BY ALL
