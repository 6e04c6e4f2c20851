-- Inspections with a machine, a time and a known result, each once.
SELECT DISTINCT ON (inspection_id, machine_id, ts)
    inspection_id, machine_id, ts, cycle_count, result, defect_type, defect_severity,
    inspector_id, batch_id
FROM quality_events JOIN event_instants USING (event_time)
WHERE machine_id <> '' AND result IN ('ok', 'nok')
