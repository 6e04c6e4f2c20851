-- Observed transitions per machine type.
WITH stays AS (
    SELECT
        machine_type, status, next_status,
        count(next_status) OVER w AS exits, sum(us) OVER w / 3.6e9 AS total_hours
    FROM timed_intervals LEFT JOIN registered_machines USING (machine_id)
    WINDOW w AS (PARTITION BY machine_type, status)
)
SELECT
    machine_type, status AS from_status, next_status AS to_status, count(*) AS transitions,
    count(*) / max(exits) AS probability, count(*) / nullif(max(total_hours), 0) AS rate_per_hour
FROM stays
WHERE next_status IS NOT NULL
GROUP BY ALL
