-- All clean events as one numbered timeline per machine.
WITH entries AS (
    SELECT machine_id, ts, 'machine' AS kind, event_id AS id, CASE event_type
        WHEN 'status_change' THEN format(
            '{} -> {} (Reason: {})', coalesce(previous_status, 'None'), status, coalesce(reason, 'None')
        )
        WHEN 'cycle_complete' THEN format('Cycle #{} completed', coalesce(cycle_count::VARCHAR, 'None'))
    END AS message
    FROM clean_events
    UNION ALL
    SELECT machine_id, ts, 'quality', inspection_id, if(result = 'ok', 'Quality check OK', format(
        'Quality check NOK - {} (severity: {})',
        coalesce(defect_type, 'None'), coalesce(defect_severity::VARCHAR, 'None')
    ))
    FROM clean_inspections
    UNION ALL BY NAME
    SELECT *, 'sensor' AS kind, metric_id AS id, 'Sensor reading' AS message FROM clean_readings
)
SELECT
    machine_id, row_number() OVER (PARTITION BY machine_id ORDER BY ts, kind, id) AS seq,
    ts, kind, id, message, temperature, vibration, speed_rpm, pressure, power_consumption
FROM entries
