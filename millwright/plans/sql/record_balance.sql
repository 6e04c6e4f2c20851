-- What becomes of the broker's records, per topic and date of arrival.
WITH timed AS (
    SELECT *, if(
        regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.(\d{3}){1,2}Z')
            AND event_time >= '0001',
        try_cast(event_time[:-2] AS TIMESTAMP), NULL
    ) AS ts
    FROM decoded_records JOIN bronze_records USING (topic, partition_no, record_offset)
),
clean AS (
    SELECT topic, partition_no, record_offset, machine_id, ts, 1 = row_number() OVER (
        PARTITION BY topic, coalesce(id, ''), machine_id, ts ORDER BY broker_ts, partition_no, record_offset
    ) AS is_first
    FROM timed
    WHERE machine_id <> '' AND ts IS NOT NULL AND (
        topic = 'sensor-metrics' OR result IN ('ok', 'nok') OR status IN (
            'idle', 'warmup', 'running', 'setup', 'planned_downtime', 'unplanned_downtime',
            'maintenance', 'maintance', 'cooldown'
        )
    )
),
shifts AS (
    SELECT machine_id, try_cast(entry.start_time AS TIME) AS opens, try_cast(entry.end_time AS TIME) AS closes
    FROM (SELECT machine_id, unnest(shift_schedule) AS entry FROM machine_registry)
    WHERE regexp_full_match(entry.start_time, '([01]\d|2[0-3]):[0-5]\d')
        AND regexp_full_match(entry.end_time, '([01]\d|2[0-3]):[0-5]\d')
),
judged AS (
    SELECT c.*, c.machine_id IN (SELECT machine_id FROM registered_machines) AS is_registered, EXISTS (
        SELECT 1 FROM shifts s WHERE s.machine_id = c.machine_id AND if(
            opens < closes, opens <= ts::TIME AND ts::TIME < closes, opens <= ts::TIME OR ts::TIME < closes
        )
    ) AS is_on_shift
    FROM clean c
),
counted AS (
    SELECT topic, partition_no, record_offset, broker_ts, count(*) AS copies FROM topic_records GROUP BY ALL
)
SELECT
    topic, broker_ts::DATE AS ingest_date,
    sum(copies)::BIGINT AS delivered, sum(copies - 1)::BIGINT AS reread,
    count(*) FILTER (is_corrupt IS NULL) AS unrouted,
    count(*) FILTER (is_corrupt) AS corrupt,
    count(*) FILTER (NOT is_corrupt AND is_first IS NULL) AS unclean,
    count(*) FILTER (NOT is_first) AS resent,
    count(*) FILTER (is_first) AS kept,
    count(*) FILTER (is_first AND NOT is_registered) AS unregistered,
    count(*) FILTER (is_first AND is_registered AND NOT is_on_shift) AS off_shift
FROM counted
LEFT JOIN decoded_records USING (topic, partition_no, record_offset)
LEFT JOIN judged USING (topic, partition_no, record_offset)
GROUP BY ALL
