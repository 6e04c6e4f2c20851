-- The fault signatures against the logged labels.
WITH labelled AS (
    SELECT * FROM reading_labels SEMI JOIN registered_machines USING (machine_id) WHERE is_anomaly
),
compared AS (
    SELECT
        anomaly_type, ts, episode_log_id,
        sensor_value IS NOT NULL AS flagged, is_anomaly IS NOT NULL AS known
    FROM anomaly_flags FULL JOIN labelled USING (metric_id, machine_id, ts, anomaly_type)
),
delays AS (
    SELECT anomaly_type, log_id, (
        SELECT epoch_us(min(ts)) FROM compared WHERE flagged AND episode_log_id = log_id
    ) - epoch_us(start_ts) AS delay_us
    FROM fault_episodes SEMI JOIN registered_machines USING (machine_id)
)
SELECT
    anomaly_type, count(*) FILTER (flagged AND known) AS true_positives,
    count(*) FILTER (flagged AND NOT known) AS false_positives,
    count(*) FILTER (known AND NOT flagged) AS false_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS "precision",
    true_positives / nullif(true_positives + false_negatives, 0) AS recall,
    count(log_id) AS episodes, count(delay_us) AS detected_episodes, avg(delay_us) / 1e6 AS mean_delay_s
FROM (
    VALUES ('temperature_spike'), ('vibration_anomaly'), ('pressure_drop'),
        ('speed_fluctuation'), ('power_surge')
) faults (anomaly_type)
LEFT JOIN (SELECT * FROM compared UNION ALL BY NAME SELECT * FROM delays) USING (anomaly_type)
GROUP BY anomaly_type
