-- The first record of each clean event, which is the one that counts.
SELECT * REPLACE (coalesce(id, '') AS id)
FROM decoded_records JOIN bronze_records USING (topic, partition_no, record_offset)
WHERE regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.(\d{3}){1,2}Z') AND (
    topic = 'sensor-metrics' OR result IN ('ok', 'nok') OR status IN (
        'idle', 'warmup', 'running', 'setup', 'planned_downtime', 'unplanned_downtime',
        'maintenance', 'maintance', 'cooldown'
    )
)
QUALIFY row_number() OVER (
    PARTITION BY topic, coalesce(id, ''), machine_id, try_cast(event_time[:-2] AS TIMESTAMP)
    ORDER BY broker_ts, partition_no, record_offset
) = 1
