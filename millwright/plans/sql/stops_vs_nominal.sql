-- Stops out of running, against the sum of their nominal chances over the running ticks.
WITH facts AS (
    SELECT machine_id, 0.005 * (1 + 3 * least(1, coalesce(operating_hours, 0) / 168)) AS failing
    FROM readings_with_status
    WHERE status = 'running'
    UNION ALL BY NAME
    SELECT machine_id, next_status FROM timed_intervals WHERE status = 'running'
)
SELECT
    machine_id, stop_status, count(failing) AS running_ticks,
    count(*) FILTER (next_status = stop_status) AS stops,
    coalesce(sum(CASE stop_status
        WHEN 'unplanned_downtime' THEN failing
        WHEN 'planned_downtime' THEN (1 - failing) * 0.02
        ELSE (1 - failing) * 0.98 * 0.05
    END), 0) AS nominal_stops,
    stops / nullif(nominal_stops, 0) AS stops_vs_nominal
FROM facts, (VALUES ('unplanned_downtime'), ('planned_downtime'), ('setup')) kinds (stop_status)
GROUP BY machine_id, stop_status
