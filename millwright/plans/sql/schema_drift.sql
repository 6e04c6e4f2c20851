-- The top-level fields that each topic's readable records send per day, against the declared ones.
WITH declared AS (
    SELECT topic, kind, unnest(names) AS field_name
    FROM (VALUES
        ('machine-events', 'string', [
            'event_id', 'machine_id', 'timestamp', 'event_type', 'status', 'previous_status', 'shift',
            'operator_id', 'reason'
        ]),
        ('machine-events', 'number', ['cycle_count']),
        ('sensor-metrics', 'string', ['metric_id', 'machine_id', 'timestamp']),
        ('sensor-metrics', 'number', [
            'temperature', 'vibration', 'speed_rpm', 'pressure', 'power_consumption', 'operating_hours'
        ]),
        ('quality-events', 'string', [
            'inspection_id', 'machine_id', 'timestamp', 'result', 'defect_type', 'inspector_id', 'batch_id'
        ]),
        ('quality-events', 'number', ['cycle_count', 'defect_severity'])
    ) listed (topic, kind, names)
),
readable AS (
    SELECT bronze_records.*, count(*) OVER (PARTITION BY topic, ingest_date) AS of_that_day
    FROM bronze_records JOIN decoded_records USING (topic, partition_no, record_offset)
    WHERE NOT is_corrupt
),
sent AS (
    SELECT readable.*, key AS field_name, CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_type
    FROM readable, json_each(payload)
    QUALIFY id = max(id) OVER (PARTITION BY topic, partition_no, record_offset, key)
),
fields AS (
    SELECT * FROM sent
    UNION ALL
    SELECT readable.*, field_name, 'missing'
    FROM readable JOIN declared USING (topic) ANTI JOIN sent USING (topic, partition_no, record_offset, field_name)
)
SELECT
    topic, ingest_date, field_name, json_type, count(*) AS records, records / of_that_day AS share,
    min(broker_ts) AS first_seen,
    CASE
        WHEN kind IS NULL THEN 'undeclared'
        WHEN json_type NOT IN ('missing', 'null') THEN if(json_type = kind, 'ok', 'wrong_type')
        WHEN field_name IN (
            'previous_status', 'operator_id', 'reason', 'defect_type', 'defect_severity', 'inspector_id',
            'batch_id'
        ) THEN 'ok'
        ELSE 'lacking'
    END AS verdict
FROM fields LEFT JOIN declared USING (topic, field_name)
GROUP BY topic, ingest_date, field_name, json_type, kind, of_that_day
