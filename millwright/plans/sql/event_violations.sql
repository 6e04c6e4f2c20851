-- Each distinct raw event that breaks a rule, with the rules it breaks.
WITH known AS (
    SELECT [
        'idle', 'warmup', 'running', 'setup', 'planned_downtime', 'unplanned_downtime',
        'maintenance', 'maintance', 'cooldown'
    ] AS statuses
),
checked AS (
    SELECT
        'machine' AS kind, 'evt-' AS id_prefix, event_id AS id, machine_id, event_time,
        coalesce(event_type, '') NOT IN ('status_change', 'cycle_complete', 'alert')
            OR NOT list_contains(statuses, coalesce(status, ''))
            OR NOT list_contains(statuses, previous_status) AS bad_enum,
        false AS bad_severity, false AS defect_mismatch, cycle_count < 0 AS negative_counter
    FROM machine_events, known
    UNION
    SELECT 'sensor', 'met_', metric_id, machine_id, event_time, false, false, false, operating_hours < 0
    FROM sensor_metrics
    UNION
    SELECT
        'quality', 'qlt_', inspection_id, machine_id, event_time,
        coalesce(result, '') NOT IN ('ok', 'nok')
            OR defect_type NOT IN ('dimensional', 'surface', 'material', 'assembly'),
        defect_severity NOT BETWEEN 1 AND 5,
        CASE result
            WHEN 'ok' THEN defect_type IS NOT NULL OR defect_severity IS NOT NULL
            WHEN 'nok' THEN defect_type IS NULL OR defect_severity IS NULL
        END,
        cycle_count < 0
    FROM quality_events
)
SELECT kind, id, machine_id, event_time, list_filter([
    if(bad_enum, 'bad_enum', NULL),
    if(regexp_full_match(id, id_prefix || '[0-9a-f]{12}'), NULL, 'bad_id'),
    if(bad_severity, 'bad_severity', NULL),
    if(ts IS NULL, 'bad_time', NULL),
    if(defect_mismatch, 'defect_mismatch', NULL),
    if(negative_counter, 'negative_counter', NULL),
    if(machine_id <> '', NULL, 'no_machine')
], lambda name: name IS NOT NULL) AS violations
FROM checked LEFT JOIN event_instants USING (event_time)
WHERE len(violations) > 0
