-- Each registered machine's scheduled time, split into losses and productive time.
WITH times AS (
    SELECT
        machine_id, sum(if(is_scheduled, us, 0)) / 1e6 AS scheduled_s,
        sum(if(status = 'unplanned_downtime' OR is_repair, us, 0)) / 1e6 AS breakdown_s,
        sum(if(status = 'setup', us, 0)) / 1e6 AS setup_s,
        sum(if(status IN ('warmup', 'cooldown'), us, 0)) / 1e6 AS ramp_s,
        sum(if(status = 'idle', us, 0)) / 1e6 AS idle_s,
        sum(if(status = 'running', us, 0)) / 1e6 AS run_s
    FROM timed_intervals
    GROUP BY ALL
),
outputs AS (
    SELECT
        machine_id,
        cycle_time * (
            SELECT coalesce(sum(delta), 0) FROM cycle_deltas WHERE machine_id = m.machine_id
        ) AS ideal_s,
        (
            SELECT coalesce(avg((result = 'ok')::INTEGER), 1)
            FROM clean_inspections WHERE machine_id = m.machine_id
        ) AS good_share
    FROM registered_machines m
)
SELECT
    times.* EXCLUDE (run_s), run_s - ideal_s AS speed_loss_s,
    ideal_s * (1 - good_share) AS quality_loss_s, ideal_s * good_share AS productive_s
FROM times JOIN outputs USING (machine_id)
