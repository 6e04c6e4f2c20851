-- The cumulative sum of each production run and sensor, folded point by point.
WITH scored AS (
    SELECT
        machine_id, seq, sensor, ts, metric_id, least(1, operating_hours / 168) AS wear,
        CASE sensor
            WHEN 'temperature' THEN (sensor_value - 46.5 - 9 * wear) * sqrt(12) / 13
            WHEN 'vibration' THEN (sensor_value - 2.5 - 1.25 * wear) * sqrt(12)
        END AS z
    FROM sensor_values
    JOIN state_progress p USING (metric_id, machine_id, ts)
    JOIN reading_labels USING (metric_id, machine_id, ts)
    WHERE p.status = 'running' AND NOT is_anomaly AND operating_hours IS NOT NULL AND z IS NOT NULL
),
charts AS (
    SELECT machine_id, seq, sensor, count(*) AS points, list_reduce(
        [{total: 0e0, peak: 0e0, alarm: NULL}]
            || list({total: z, peak: 0e0, alarm: ts} ORDER BY ts, metric_id),
        lambda so_far, point: {
            total: greatest(0, so_far.total + point.total - 0.5),
            peak: greatest(so_far.peak, so_far.total + point.total - 0.5),
            alarm: coalesce(
                so_far.alarm, if(round(so_far.total + point.total - 0.5, 6) > 5, point.alarm, NULL)
            )
        }
    ) AS chart
    FROM scored
    GROUP BY machine_id, seq, sensor
)
SELECT
    c.machine_id, c.seq, sensor, points, chart.peak AS peak_sum, chart.alarm AS alarm_ts,
    f.seq IS NOT NULL AS ended_in_failure, (epoch_us(f.start_ts) - epoch_us(alarm_ts)) / 1e6 AS notice_s
FROM charts c
LEFT JOIN state_intervals f
    ON f.machine_id = c.machine_id AND f.seq = c.seq + 1 AND f.status = 'unplanned_downtime'
