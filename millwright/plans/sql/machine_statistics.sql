-- The statistics report per machine.
WITH facts AS (
    SELECT machine_id FROM registered_machines
    UNION ALL BY NAME SELECT machine_id, ts, event_id AS id, status, cycle_count FROM clean_events
    UNION ALL BY NAME SELECT machine_id, ts, metric_id AS id, operating_hours AS age FROM clean_readings
    UNION ALL BY NAME SELECT machine_id, ts, result, cycle_count FROM clean_inspections
)
SELECT
    machine_id, coalesce(arg_max(status, (ts, id)), 'idle') AS current_state,
    coalesce(arg_max(cycle_count, (ts, cycle_count)) FILTER (cycle_count >= 0), 0) AS total_cycles,
    count(*) FILTER (result = 'ok') AS good_parts, count(*) FILTER (result = 'nok') AS bad_parts,
    round_even(coalesce(100 * good_parts / nullif(good_parts + bad_parts, 0), 100), 2) AS quality_rate,
    round_even(coalesce(arg_max(age, (ts, id)), 0), 2) AS operating_hours,
    round_even(100 * least(1, coalesce(arg_max(age, (ts, id)), 0) / 168), 2) AS wear_factor
FROM facts
GROUP BY machine_id
