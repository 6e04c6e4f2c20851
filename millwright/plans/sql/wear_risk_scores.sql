-- Wear and nominal risks at each reading.
SELECT
    metric_id, machine_id, ts, operating_hours, if(operating_hours > 168, 1, operating_hours / 168) AS wear,
    0.05 + 0.15 * wear AS defect_chance, 0.005 * (1 + 3 * wear) AS failure_chance
FROM clean_readings
