-- Each reading with its machine's latest status.
WITH reports AS (SELECT machine_id, ts, arg_max(status, event_id) AS status FROM clean_events GROUP BY ALL)
SELECT
    metric_id, r.machine_id, r.ts, status, reports.ts AS status_ts,
    temperature, vibration, speed_rpm, pressure, power_consumption, operating_hours
FROM clean_readings r ASOF LEFT JOIN reports ON r.machine_id = reports.machine_id AND r.ts >= reports.ts
