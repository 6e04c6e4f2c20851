-- Parts made up to each revealed counter value.
WITH counters AS (
    SELECT machine_id, ts, max(cycle_count) AS cycle_count
    FROM (
        SELECT machine_id, ts, cycle_count FROM clean_events
        UNION ALL SELECT machine_id, ts, cycle_count FROM clean_inspections
    )
    WHERE cycle_count >= 0
    GROUP BY ALL
),
linked AS (
    SELECT *, lag(cycle_count, 1, 0) OVER (PARTITION BY machine_id ORDER BY ts) AS previous FROM counters
)
SELECT
    machine_id, ts, cycle_count,
    if(cycle_count < previous, cycle_count, cycle_count - previous) AS delta,
    cycle_count < previous AS is_restart
FROM linked
