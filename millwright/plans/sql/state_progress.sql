-- Time in the current state at each reading.
WITH latest AS (
    SELECT * FROM state_intervals QUALIFY seq = max(seq) OVER (PARTITION BY machine_id, start_ts)
)
SELECT
    metric_id, r.machine_id, ts, seq, status, (epoch_us(ts) - epoch_us(start_ts)) / 1e6 AS time_in_state_s,
    CASE
        WHEN duration_s = 0 THEN 0
        WHEN duration_s > 0 THEN least(1, time_in_state_s / duration_s)
    END AS progress
FROM clean_readings r ASOF LEFT JOIN latest i ON r.machine_id = i.machine_id AND ts >= start_ts
