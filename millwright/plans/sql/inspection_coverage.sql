-- Inspections and cycle events per cycle made.
SELECT
    machine_id, coalesce(sum(delta), 0)::BIGINT AS cycles, count(result) AS inspections,
    count(*) FILTER (event_type = 'cycle_complete') AS cycle_events,
    inspections / nullif(cycles, 0) AS inspection_rate, cycle_events / nullif(cycles, 0) AS event_rate,
    inspection_rate / 0.15 AS inspection_vs_nominal, event_rate / 0.30 AS event_vs_nominal
FROM (
    SELECT machine_id, delta FROM cycle_deltas
    UNION ALL BY NAME SELECT machine_id, result FROM clean_inspections
    UNION ALL BY NAME SELECT machine_id, event_type FROM clean_events
)
GROUP BY machine_id
