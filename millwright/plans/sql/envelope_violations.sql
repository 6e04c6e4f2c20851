-- Sensor values outside the healthy range of their status. Speed is in percent of rated speed.
WITH ranges AS (
    SELECT
        status, unnest(['temperature', 'vibration', 'speed_rpm', 'pressure', 'power_consumption']) AS sensor,
        unnest(lows::DOUBLE[]) AS base_low, unnest(highs::DOUBLE[]) AS base_high
    FROM (
        VALUES
            ('idle', [43, 0.1, 0, 0, 0.5], [47, 0.5, 0, 1, 2]),
            ('warmup', [19.5, 0.7, 0, 1.8, 5], [48, 2.8, 50, 6, 15]),
            ('running', [40, 2, 90, 5.5, 12], [53, 3, 98, 6.5, 20]),
            ('setup', [34, 0.5, 0, 3, 3], [38, 2, 30, 3, 8]),
            ('planned_downtime', [22, 0, 0, 0, 0.2], [27, 0.2, 0, 1, 1]),
            ('unplanned_downtime', [22, 0, 0, 0, 0.2], [27, 0.2, 0, 1, 1]),
            ('maintenance', [23, 0, 0, 0, 0], [27, 0.1, 0, 0, 0.5]),
            ('cooldown', [19.5, 0, 0, 1.8, 0], [48, 2.2, 30, 6, 5])
    ) envelopes (status, lows, highs)
),
bounded AS (
    SELECT
        *, if(operating_hours > 168, 1, operating_hours / 168) AS wear,
        CASE
            WHEN status = 'running' AND sensor = 'temperature' THEN 9 * wear
            WHEN status = 'running' AND sensor = 'vibration' THEN 1.25 * wear
            ELSE 0
        END AS rise,
        if(sensor = 'speed_rpm', floor(base_low * rated_speed / 100), base_low + rise) AS low,
        if(sensor = 'speed_rpm', floor(base_high * rated_speed / 100), base_high + rise) AS high
    FROM sensor_values JOIN ranges USING (status, sensor) JOIN registered_machines USING (machine_id)
)
SELECT metric_id, machine_id, ts, sensor, status, sensor_value, low, high
FROM bounded
WHERE round(greatest(low - sensor_value, sensor_value - high), 6) > 0.005
