-- Least-squares drift per machine and measure.
WITH points AS (
    SELECT machine_id, sensor AS measure, operating_hours AS x, sensor_value AS y
    FROM sensor_values JOIN reading_labels USING (metric_id, machine_id, ts)
    WHERE status = 'running' AND NOT is_anomaly AND sensor IN ('temperature', 'vibration')
    UNION ALL
    SELECT machine_id, 'yield', operating_hours, (result = 'ok')::DOUBLE
    FROM clean_inspections ASOF JOIN reported_hours USING (machine_id, ts)
)
SELECT
    machine_id, measure, count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    if(min(y) < max(y), corr(y, x) ^ 2, NULL) AS r2,
    max(CASE measure
        WHEN 'temperature' THEN degradation.temperature_increase_rate
        WHEN 'vibration' THEN degradation.vibration_increase_rate
        ELSE -degradation.quality_degradation_rate
    END) AS declared_slope
FROM points JOIN machine_registry USING (machine_id) SEMI JOIN registered_machines USING (machine_id)
WHERE x IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT x) > 1
