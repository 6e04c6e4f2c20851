-- Running readings in the eight hours before and after each finished maintenance.
WITH nearby AS (
    SELECT i.*, r.* EXCLUDE (machine_id, status), ts < start_ts AS is_before, ts >= end_ts AS is_after
    FROM (SELECT * FROM state_intervals WHERE status = 'maintenance' AND NOT is_open) i
    LEFT JOIN (SELECT * FROM readings_with_status WHERE status = 'running') r
        ON r.machine_id = i.machine_id
        AND ts >= start_ts - INTERVAL 8 HOUR AND ts < end_ts + INTERVAL 8 HOUR
)
SELECT
    machine_id, seq, start_ts, end_ts, is_repair,
    avg(temperature) FILTER (is_before) AS temperature_before,
    avg(temperature) FILTER (is_after) AS temperature_after,
    avg(vibration) FILTER (is_before) AS vibration_before,
    avg(vibration) FILTER (is_after) AS vibration_after,
    arg_max(operating_hours, (ts, metric_id)) FILTER (is_before) AS hours_before,
    arg_min(operating_hours, (ts, metric_id)) FILTER (is_after) AS hours_after,
    hours_after < hours_before AS was_reset
FROM nearby
GROUP BY machine_id, seq, start_ts, end_ts, is_repair
