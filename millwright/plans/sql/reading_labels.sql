-- Each reading with the fault episode that covers it.
SELECT metric_id, r.machine_id, ts, log_id IS NOT NULL AS is_anomaly, anomaly_type, log_id AS episode_log_id
FROM clean_readings r
LEFT JOIN fault_episodes e ON e.machine_id = r.machine_id AND start_ts <= ts AND ts < end_ts
