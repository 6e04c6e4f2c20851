-- The operating hours that a machine reported at each instant.
SELECT machine_id, ts, arg_max(operating_hours, metric_id) AS operating_hours
FROM clean_readings
WHERE operating_hours IS NOT NULL
GROUP BY ALL
