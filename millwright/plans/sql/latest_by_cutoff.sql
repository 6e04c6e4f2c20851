-- Each machine's latest event and reading, at noon on 30 March 2025 and at the end of time.
WITH cutoffs (as_of) AS (VALUES (TIMESTAMP '2025-03-30 12:00:00'), (TIMESTAMP 'infinity')),
last_events AS (
    SELECT as_of, machine_id, status, operator_id, ts AS status_ts
    FROM clean_events JOIN cutoffs ON ts <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, machine_id ORDER BY ts DESC, event_id DESC) = 1
),
last_readings AS (
    SELECT ts AS reading_ts, * EXCLUDE (metric_id, ts)
    FROM clean_readings JOIN cutoffs ON ts <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, machine_id ORDER BY ts DESC, metric_id DESC) = 1
)
SELECT * FROM last_events FULL JOIN last_readings USING (as_of, machine_id)
