-- Raw machine events whose time is read on the Berlin wall clock, with defaults filled.
SELECT
    event_id, machine_id AS raw_machine_id, event_time, coalesce(machine_id, '') AS machine_id,
    if(
        timezone('Europe/Berlin', timezone('Europe/Berlin', ts) - INTERVAL 1 HOUR) = ts,
        timezone('UTC', timezone('Europe/Berlin', ts)) - INTERVAL 1 HOUR,
        timezone('UTC', timezone('Europe/Berlin', ts))
    ) AS ts,
    coalesce(event_type, 'status_change') AS event_type,
    if(status = 'maintance', 'maintenance', coalesce(status, 'idle')) AS status,
    if(previous_status = 'maintance', 'maintenance', previous_status) AS previous_status,
    coalesce(cycle_count, 0) AS cycle_count, coalesce(shift, 'day') AS shift, operator_id, reason
FROM (SELECT DISTINCT * FROM machine_events) LEFT JOIN event_instants USING (event_time)
