-- Running readings at 95% wear or more.
SELECT
    metric_id, machine_id, ts, operating_hours, least(1, operating_hours / 168) AS wear,
    operating_hours - 159.6 AS overdue_hours
FROM readings_with_status
WHERE status = 'running' AND operating_hours >= 159.6
