-- Each status change against the state graph.
SELECT
    event_id, machine_id, ts, previous_status, status,
    source IS NOT NULL AS is_legal, coalesce(timed, false) AS is_timed
FROM clean_events LEFT JOIN legal_transitions ON source = previous_status AND target = status
WHERE event_type = 'status_change'
