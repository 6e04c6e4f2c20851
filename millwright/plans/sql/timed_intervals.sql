-- State intervals with their exact length, their successor, and whether their time was scheduled.
SELECT
    *, epoch_us(end_ts) - epoch_us(start_ts) AS us,
    lead(status) OVER (PARTITION BY machine_id ORDER BY seq) AS next_status,
    is_repair OR status NOT IN ('planned_downtime', 'maintenance') AS is_scheduled
FROM state_intervals
