-- How well each warning threshold would have announced each machine type's unplanned stops.
WITH candidates AS (
    SELECT sensor, unnest(range(50, 101, 5))::INTEGER AS threshold_pct
    FROM (VALUES ('temperature'), ('vibration')) watched (sensor)
),
failures AS (SELECT machine_id, seq, start_ts FROM state_intervals WHERE status = 'unplanned_downtime'),
raised AS (
    SELECT machine_type, sensor, threshold_pct, v.machine_id, metric_id, ts, seq, start_ts
    FROM sensor_values v JOIN registered_machines USING (machine_id) JOIN candidates USING (sensor)
    LEFT JOIN failures f ON f.machine_id = v.machine_id AND ts < start_ts AND start_ts <= ts + INTERVAL 1 HOUR
    WHERE status = 'running'
        AND sensor_value >= threshold_pct / 100 * if(sensor = 'temperature', max_temperature, max_vibration)
),
alert_counts AS (
    SELECT
        machine_type, sensor, threshold_pct, count(DISTINCT (machine_id, metric_id, ts)) AS raised,
        count(DISTINCT (machine_id, metric_id, ts)) FILTER (seq IS NOT NULL) AS announcing
    FROM raised
    GROUP BY ALL
),
notices AS (
    SELECT machine_type, sensor, threshold_pct, count(*) AS caught, avg(us) / 1e6 AS notice_s
    FROM (
        SELECT machine_type, sensor, threshold_pct, machine_id, seq, max(epoch_us(start_ts - ts)) AS us
        FROM raised WHERE seq IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
),
types AS (
    SELECT machine_type, count(seq) AS stops
    FROM registered_machines LEFT JOIN failures USING (machine_id)
    GROUP BY ALL
),
rated AS (
    SELECT
        machine_type, sensor, threshold_pct, coalesce(raised, 0) AS alerts,
        coalesce(announcing, 0) AS true_alerts, stops, coalesce(caught, 0) AS caught_stops,
        true_alerts / nullif(alerts, 0) AS "precision", caught_stops / nullif(stops, 0) AS recall,
        notice_s AS mean_notice_s,
        coalesce(round(2 * "precision" * recall / nullif("precision" + recall, 0), 9), 0) AS merit
    FROM types CROSS JOIN candidates
    LEFT JOIN alert_counts USING (machine_type, sensor, threshold_pct)
    LEFT JOIN notices USING (machine_type, sensor, threshold_pct)
)
SELECT * EXCLUDE (merit), merit > 0 AND 1 = row_number() OVER (
    PARTITION BY machine_type, sensor ORDER BY merit DESC, threshold_pct DESC
) AS is_best
FROM rated
