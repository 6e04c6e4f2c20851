-- The typed payload fields of each record of the three event topics.
WITH parsed AS (
    SELECT
        topic, partition_no, record_offset,
        CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS j,
        if(topic = 'machine-events', j, NULL) AS e,
        if(topic = 'sensor-metrics', j, NULL) AS s,
        if(topic = 'quality-events', j, NULL) AS q
    FROM bronze_records
    WHERE topic IN ('machine-events', 'sensor-metrics', 'quality-events')
)
SELECT
    topic, partition_no, record_offset, j IS NULL AS is_corrupt,
    coalesce(e ->> 'event_id', s ->> 'metric_id', q ->> 'inspection_id') AS id,
    j ->> 'machine_id' AS machine_id,
    j ->> 'timestamp' AS event_time,
    e ->> 'event_type' AS event_type,
    e ->> 'status' AS status,
    e ->> 'previous_status' AS previous_status,
    try_cast(json_extract(coalesce(e, q), 'cycle_count')::VARCHAR AS BIGINT) AS cycle_count,
    e ->> 'shift' AS shift,
    e ->> 'operator_id' AS operator_id,
    e ->> 'reason' AS reason,
    try_cast(json_extract(s, 'temperature')::VARCHAR AS DOUBLE) AS temperature,
    try_cast(json_extract(s, 'vibration')::VARCHAR AS DOUBLE) AS vibration,
    try_cast(json_extract(s, 'speed_rpm')::VARCHAR AS INTEGER) AS speed_rpm,
    try_cast(json_extract(s, 'pressure')::VARCHAR AS DOUBLE) AS pressure,
    try_cast(json_extract(s, 'power_consumption')::VARCHAR AS DOUBLE) AS power_consumption,
    try_cast(json_extract(s, 'operating_hours')::VARCHAR AS DOUBLE) AS operating_hours,
    q ->> 'result' AS result,
    q ->> 'defect_type' AS defect_type,
    try_cast(json_extract(q, 'defect_severity')::VARCHAR AS INTEGER) AS defect_severity,
    q ->> 'inspector_id' AS inspector_id,
    q ->> 'batch_id' AS batch_id
FROM parsed
