-- Machine events with a machine, a time and a known status, each once.
SELECT DISTINCT ON (event_id, machine_id, ts)
    event_id, machine_id, ts, event_type,
    if(status = 'maintance', 'maintenance', status) AS status,
    if(previous_status = 'maintance', 'maintenance', previous_status) AS previous_status,
    cycle_count, shift, operator_id, reason
FROM machine_events JOIN event_instants USING (event_time)
WHERE machine_id <> '' AND status IN (
    'idle', 'warmup', 'running', 'setup', 'planned_downtime', 'unplanned_downtime',
    'maintenance', 'maintance', 'cooldown'
)
