-- Expected downtime per running hour for each candidate interval and machine type.
WITH facts AS (
    SELECT
        machine_id, operating_hours, 0 AS failures,
        greatest(
            0, operating_hours - lag(operating_hours) OVER (PARTITION BY machine_id ORDER BY ts, metric_id)
        ) AS exposure
    FROM clean_readings
    WHERE operating_hours IS NOT NULL
    UNION ALL
    SELECT i.machine_id, operating_hours, 1, 0
    FROM state_intervals i ASOF JOIN reported_hours h ON i.machine_id = h.machine_id AND start_ts >= ts
    WHERE status = 'unplanned_downtime'
),
rates AS (
    SELECT
        machine_type, 24 * floor(operating_hours / 24) AS age,
        24 * sum(failures) / nullif(sum(exposure), 0) AS per_bin
    FROM facts JOIN registered_machines USING (machine_id)
    GROUP BY ALL
),
costs AS (
    SELECT machine_type, interval_hours::INTEGER AS interval_hours, repair_hours, (
        SELECT coalesce(sum(per_bin), 0) FROM rates
        WHERE machine_type = t.machine_type AND age >= 0 AND age < interval_hours
    ) AS expected_failures
    FROM (SELECT machine_type, avg(mttr_hours) AS repair_hours FROM registered_machines GROUP BY ALL) t,
        range(24, 169, 24) candidates (interval_hours)
)
SELECT
    machine_type, interval_hours, expected_failures,
    (4 + expected_failures * repair_hours) / interval_hours AS downtime_per_hour,
    (row_number() OVER (
        PARTITION BY machine_type ORDER BY downtime_per_hour, interval_hours
    ))::INTEGER AS place
FROM costs
