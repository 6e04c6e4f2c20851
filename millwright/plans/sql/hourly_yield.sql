-- Inspection yield per machine and hour.
SELECT
    machine_id, date_trunc('hour', ts) AS window_start, count(*) AS inspected,
    count(*) FILTER (result = 'ok') AS good, good / inspected AS quality
FROM clean_inspections
GROUP BY machine_id, window_start
