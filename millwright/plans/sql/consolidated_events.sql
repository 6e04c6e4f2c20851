-- Each clean event of all four routes once, from the first route that holds it.
WITH copies AS (
    SELECT 'machine' AS kind, 'table' AS route, * RENAME (event_id AS id) FROM machine_events
    UNION ALL BY NAME SELECT 'sensor' AS kind, 'table' AS route, * RENAME (metric_id AS id) FROM sensor_metrics
    UNION ALL BY NAME
    SELECT 'quality' AS kind, 'table' AS route, * RENAME (inspection_id AS id) FROM quality_events
    UNION ALL BY NAME
    SELECT split_part(topic, '-', 1) AS kind, 'broker' AS route, *
    FROM decoded_records JOIN bronze_records USING (topic, partition_no, record_offset)
    UNION ALL BY NAME
    SELECT 'sensor' AS kind, 'export' AS route, * RENAME (metric_id AS id) FROM decoded_export
    UNION ALL BY NAME
    SELECT
        * REPLACE (
            CASE kind WHEN 'reading' THEN 'sensor' WHEN 'inspection' THEN 'quality' ELSE 'machine' END AS kind,
            if(kind = 'cycle', 'running', status) AS status
        ),
        'console' AS route, 'log-' || log_id AS id, strftime(logged_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS event_time,
        CASE kind WHEN 'cycle' THEN 'cycle_complete' WHEN 'transition' THEN 'status_change' END AS event_type
    FROM console_events
)
SELECT
    kind, coalesce(id, '') AS id, machine_id, try_cast(event_time[:-2] AS TIMESTAMP) AS ts, route, event_type,
    if(status = 'maintance', 'maintenance', status) AS status,
    if(previous_status = 'maintance', 'maintenance', previous_status) AS previous_status,
    cycle_count, shift, operator_id, reason,
    if(isfinite(temperature), temperature, NULL) AS temperature,
    if(isfinite(vibration), vibration, NULL) AS vibration,
    speed_rpm,
    if(isfinite(pressure), pressure, NULL) AS pressure,
    if(isfinite(power_consumption), power_consumption, NULL) AS power_consumption,
    if(isfinite(operating_hours), operating_hours, NULL) AS operating_hours,
    result, defect_type, defect_severity, inspector_id, batch_id
FROM copies
WHERE machine_id <> '' AND year(ts) > 0
    AND regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.(\d{3}){1,2}Z')
    AND (kind = 'sensor' OR result IN ('ok', 'nok') OR status IN (
        'idle', 'warmup', 'running', 'setup', 'planned_downtime', 'unplanned_downtime',
        'maintenance', 'maintance', 'cooldown'
    ))
QUALIFY 1 = row_number() OVER (
    PARTITION BY kind, coalesce(id, ''), machine_id, ts
    ORDER BY
        list_position(['table', 'broker', 'export', 'console'], route),
        broker_ts, partition_no, record_offset, file_name, line_no
)
