-- State intervals cut at the full hour.
SELECT
    machine_id, seq, window_start, status, is_repair,
    greatest(i.start_ts, window_start) AS start_ts,
    least(i.end_ts, window_start + INTERVAL 1 HOUR) AS end_ts,
    date_diff(
        'microsecond', greatest(i.start_ts, window_start), least(i.end_ts, window_start + INTERVAL 1 HOUR)
    ) / 1e6 AS duration_s
FROM state_intervals i,
    unnest(range(date_trunc('hour', i.start_ts), i.end_ts, INTERVAL 1 HOUR)) windows (window_start)
WHERE i.duration_s > 0
