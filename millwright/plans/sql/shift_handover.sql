-- What each machine did in each shift in which it reported, and how it was left.
WITH happenings AS (
    SELECT machine_id, ts FROM clean_events
    UNION ALL BY NAME SELECT machine_id, ts FROM clean_readings
    UNION ALL BY NAME SELECT machine_id, ts, result AS what FROM clean_inspections
    UNION ALL BY NAME SELECT machine_id, ts, alert_level AS what FROM sensor_alerts
    UNION ALL BY NAME SELECT machine_id, start_ts AS ts, status AS what FROM state_intervals
    UNION ALL BY NAME (
        SELECT machine_id, ts, delta FROM cycle_deltas QUALIFY ts > min(ts) OVER (PARTITION BY machine_id)
    )
),
shifts AS (
    SELECT
        s.machine_id, shift_date, shift_no, closes,
        coalesce(sum(delta), 0)::BIGINT AS pieces,
        count(*) FILTER (what IN ('ok', 'nok')) AS inspected,
        count(*) FILTER (what = 'nok') AS rejects,
        count(*) FILTER (what = 'warning') AS warnings,
        count(*) FILTER (what = 'critical') AS criticals,
        count(*) FILTER (what = 'unplanned_downtime') AS stops
    FROM shift_occurrences s JOIN happenings h ON h.machine_id = s.machine_id AND opens <= ts AND ts < closes
    GROUP BY ALL
),
statuses AS (SELECT machine_id, ts, arg_max(status, event_id) AS status FROM clean_events GROUP BY ALL)
SELECT
    s.machine_id, shift_date, shift_no, pieces, inspected, rejects, 10 * rejects > inspected AS low_yield,
    warnings, criticals, stops, status AS closing_status, operating_hours,
    if(operating_hours > 168, 1, operating_hours / 168) AS wear, operating_hours >= 159.6e0 AS needs_maintenance
FROM shifts s
ASOF LEFT JOIN statuses e ON e.machine_id = s.machine_id AND e.ts < closes
ASOF LEFT JOIN reported_hours r ON r.machine_id = s.machine_id AND r.ts < closes
