-- Each reject with the readings of the five minutes up to it.
SELECT
    inspection_id, q.machine_id, q.ts, defect_type, count(metric_id) AS readings,
    max(temperature) AS peak_temperature, max(vibration) AS peak_vibration,
    min(pressure) AS lowest_pressure
FROM (SELECT * FROM clean_inspections WHERE result = 'nok') q
LEFT JOIN clean_readings r
    ON r.machine_id = q.machine_id AND r.ts BETWEEN q.ts - INTERVAL 5 MINUTE AND q.ts
GROUP BY ALL
