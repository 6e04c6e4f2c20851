-- One episode per start marker in the console logs.
WITH markers AS (
    SELECT
        log_id, logged_at,
        regexp_extract(
            line, '^\[ANOMALY INJECTED\] ([^ :]+): ([^ :]+) for (\d{1,6})s$', ['machine', 'fault', 'stated']
        ) AS marker,
        try_cast(marker['stated'] AS INTEGER) AS stated_s,
        concat(marker['machine'], regexp_extract(line, '^\[ANOMALY ENDED\] ([^ :]+):', 1)) AS machine_id
    FROM console_lines
    WHERE machine_id <> ''
),
linked AS (
    SELECT *, lead(logged_at) OVER w AS next_at, lead(stated_s IS NULL, 1, false) OVER w AS is_closed
    FROM markers
    WINDOW w AS (PARTITION BY machine_id ORDER BY logged_at, log_id)
)
SELECT
    log_id, machine_id, marker['fault'] AS anomaly_type, logged_at AS start_ts,
    if(is_closed, next_at, least(logged_at + to_seconds(stated_s), next_at)) AS end_ts,
    stated_s, is_closed
FROM linked
WHERE stated_s IS NOT NULL
