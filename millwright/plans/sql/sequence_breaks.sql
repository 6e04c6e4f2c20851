-- Events that contradict their predecessor.
WITH linked AS (
    SELECT *, lag(status) OVER w AS last_status, lag(ts) OVER w AS last_ts
    FROM clean_events
    WINDOW w AS (PARTITION BY machine_id ORDER BY ts, event_id)
)
SELECT
    event_id, machine_id, ts,
    CASE
        WHEN event_type = 'status_change' AND previous_status IS DISTINCT FROM last_status
            THEN 'previous_mismatch'
        WHEN event_type = 'cycle_complete' AND last_status <> 'running' THEN 'cycle_outside_running'
    END AS break_kind,
    previous_status, status, last_status, last_ts
FROM linked
WHERE last_ts IS NOT NULL AND break_kind IS NOT NULL
