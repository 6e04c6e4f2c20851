-- Intervals that have ended, with the legality of their exit and the running hours.
SELECT
    machine_id, seq, status, start_ts, end_ts, is_repair, next_status,
    source IS NOT NULL AS is_legal_exit, running_hours
FROM timed_intervals
JOIN hours_since_maintenance USING (machine_id, seq, status, end_ts)
LEFT JOIN legal_transitions ON source = status AND target = next_status
WHERE NOT is_open
