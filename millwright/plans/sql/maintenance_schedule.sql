-- Each line's maintenances, one after the other, none before it is due.
WITH RECURSIVE queue AS (
    SELECT
        machine_id, line_name,
        as_of + to_seconds(round(due_in_hours * 3.6e6)::BIGINT // 1000) AS due_ts,
        row_number() OVER (PARTITION BY line_name ORDER BY due_ts, machine_id)::INTEGER AS place,
        max(as_of) OVER () AS begins
    FROM maintenance_forecast JOIN registered_machines USING (machine_id)
    WHERE due_date IS NOT NULL
),
slots AS (
    SELECT machine_id, line_name, place, due_ts, greatest(begins, due_ts) AS start_ts FROM queue WHERE place = 1
    UNION ALL
    SELECT q.machine_id, q.line_name, q.place, q.due_ts, greatest(q.due_ts, start_ts + INTERVAL 4 HOUR)
    FROM slots s JOIN queue q ON q.line_name IS NOT DISTINCT FROM s.line_name AND q.place = s.place + 1
)
SELECT
    *, start_ts + INTERVAL 4 HOUR AS end_ts, (epoch_us(start_ts) - epoch_us(due_ts)) / 3.6e9 AS wait_hours
FROM slots
