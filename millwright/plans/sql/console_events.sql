-- The events printed in the console logs.
WITH matched AS (
    SELECT
        log_id, logged_at,
        regexp_extract(
            line, '(?s)^\[\d\d:\d\d:\d\d\] ([^ ]+): ([^ ]+) -> ([^ ]+) \(Reason: (.*)\)$',
            ['machine', 'source', 'target', 'reason']
        ) AS change,
        regexp_extract(
            line, '^\[\d\d:\d\d:\d\d\] ([^ ]+): Cycle #(-?\d+) completed$', ['machine', 'counter']
        ) AS part,
        regexp_extract(line, '^\[OK\] \[\d\d:\d\d:\d\d\] ([^ ]+): Quality check OK$', ['machine']) AS pass,
        regexp_extract(
            line,
            '^\[NOK\] \[\d\d:\d\d:\d\d\] ([^ ]+): Quality check NOK - ([^ ]+) \(severity: (-?\d+)\)$',
            ['machine', 'defect', 'severity']
        ) AS reject,
        regexp_extract(
            line,
            '^([^ ]+) +\| Temp: +(-?\d+(?:\.\d+)?)C \| Vib: +(-?\d+(?:\.\d+)?)mm/s'
                || ' \| Press: +(-?\d+(?:\.\d+)?)bar \| RPM: +(-?\d+) \| Power: +(-?\d+(?:\.\d+)?)kW$',
            ['machine', 'temperature', 'vibration', 'pressure', 'speed', 'power']
        ) AS reading
    FROM console_lines
)
SELECT
    log_id, logged_at,
    CASE
        WHEN change.machine <> '' THEN 'transition'
        WHEN try_cast(part.counter AS BIGINT) IS NOT NULL THEN 'cycle'
        WHEN pass.machine <> '' OR try_cast(reject.severity AS INTEGER) IS NOT NULL THEN 'inspection'
        WHEN try_cast(reading.speed AS INTEGER) IS NOT NULL THEN 'reading'
    END AS kind,
    nullif(
        concat(change.machine, part.machine, pass.machine, reject.machine, reading.machine), 'None'
    ) AS machine_id,
    nullif(nullif(change.source, ''), 'None') AS previous_status,
    nullif(nullif(change.target, ''), 'None') AS status,
    if(kind = 'transition', nullif(change.reason, 'None'), NULL) AS reason,
    try_cast(part.counter AS BIGINT) AS cycle_count,
    CASE WHEN pass.machine <> '' THEN 'ok' WHEN reject.machine <> '' THEN 'nok' END AS result,
    nullif(nullif(reject.defect, ''), 'None') AS defect_type,
    try_cast(reject.severity AS INTEGER) AS defect_severity,
    try_cast(reading.temperature AS DOUBLE) AS temperature,
    try_cast(reading.vibration AS DOUBLE) AS vibration,
    try_cast(reading.speed AS INTEGER) AS speed_rpm,
    try_cast(reading.pressure AS DOUBLE) AS pressure,
    try_cast(reading.power AS DOUBLE) AS power_consumption
FROM matched
WHERE kind IS NOT NULL
