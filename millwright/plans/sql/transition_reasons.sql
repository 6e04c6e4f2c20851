-- The standard reason of each change and cycle.
SELECT
    event_id, machine_id, ts, event_type,
    if(
        event_type = 'cycle_complete',
        'Cycle ' || coalesce(cycle_count::VARCHAR, 'None') || ' completed',
        coalesce(wording, 'Transition from ' || coalesce(previous_status, 'None') || ' to ' || status)
    ) AS standard_reason
FROM clean_events LEFT JOIN legal_transitions ON source = previous_status AND target = status
WHERE event_type IN ('status_change', 'cycle_complete')
