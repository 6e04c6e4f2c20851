-- Readings at which a sensor's alert level differs from that of the reading before.
WITH levels AS (
    SELECT metric_id, machine_id, ts, sensor, coalesce(alert_level, 'info') AS alert_level, v.sensor_value
    FROM sensor_values v
    SEMI JOIN registered_machines USING (machine_id)
    LEFT JOIN sensor_alerts USING (metric_id, machine_id, ts, sensor)
    WHERE sensor IN ('temperature', 'vibration')
)
SELECT
    metric_id, machine_id, ts, sensor,
    lag(alert_level, 1, 'info') OVER history AS previous_level,
    alert_level, sensor_value
FROM levels
WINDOW history AS (PARTITION BY machine_id, sensor ORDER BY ts, metric_id)
QUALIFY previous_level <> alert_level
