-- Clean exported readings with their wear and fault label.
WITH exported AS (
    SELECT * REPLACE (coalesce(metric_id, '') AS metric_id), try_cast(event_time[:-2] AS TIMESTAMP) AS ts
    FROM decoded_export
    WHERE machine_id <> '' AND ts IS NOT NULL
        AND regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.(\d{3}){1,2}Z')
)
SELECT
    metric_id, r.machine_id, ts, temperature, vibration, speed_rpm, pressure, power_consumption,
    operating_hours, if(operating_hours > 168, 1, operating_hours / 168) AS wear,
    log_id IS NOT NULL AS is_anomaly, anomaly_type
FROM exported r
LEFT JOIN fault_episodes e ON e.machine_id = r.machine_id AND start_ts <= ts AND ts < end_ts
QUALIFY row_number() OVER (PARTITION BY metric_id, r.machine_id, ts ORDER BY file_name, line_no) = 1
