-- Episodes of all five faults, with their length.
SELECT
    machine_id, anomaly_type, start_ts, end_ts, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS duration_s,
    readings, duration_s NOT BETWEEN 30 AND 180 AS is_unusual_length
FROM flag_episodes
