-- The alerts of the hour before each unplanned stop.
SELECT
    i.machine_id, seq, start_ts AS failed_at, reason,
    count(*) FILTER (alert_level = 'warning') AS warnings,
    count(*) FILTER (alert_level = 'critical') AS criticals,
    max(epoch_us(start_ts) - epoch_us(ts)) / 1e6 AS notice_s
FROM (SELECT * FROM state_intervals WHERE status = 'unplanned_downtime') i
LEFT JOIN sensor_alerts a
    ON a.machine_id = i.machine_id AND ts >= start_ts - INTERVAL 1 HOUR AND ts < start_ts
GROUP BY ALL
