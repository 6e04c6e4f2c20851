-- Flags of one machine and fault that are at most two minutes apart.
WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY machine_id, anomaly_type ORDER BY ts) AS pause
    FROM anomaly_flags
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 120 SECOND) OVER (
        PARTITION BY machine_id, anomaly_type ORDER BY ts
    ) AS episode
    FROM paused
)
SELECT
    machine_id, anomaly_type, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
    max(sensor_value) AS peak_value
FROM numbered
GROUP BY machine_id, anomaly_type, episode
