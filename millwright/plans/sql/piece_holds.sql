-- Runs of counter steps that share an instant with a logged fault.
WITH faults AS (SELECT * FROM fault_episodes WHERE end_ts > start_ts),
steps AS (SELECT *, lag(ts) OVER (PARTITION BY machine_id ORDER BY ts) AS began FROM cycle_deltas),
marked AS (
    SELECT *, EXISTS (
        SELECT * FROM faults f WHERE f.machine_id = s.machine_id AND start_ts <= ts AND end_ts > began
    ) AS touched
    FROM steps s
),
edges AS (
    SELECT *, is_restart OR NOT lag(touched, 1, false) OVER (PARTITION BY machine_id ORDER BY ts) AS opens
    FROM marked
),
runs AS (
    SELECT
        machine_id, min(began) AS from_ts, max(ts) AS to_ts, arg_max(cycle_count, ts) AS last_piece,
        sum(delta)::BIGINT AS pieces
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY machine_id ORDER BY ts) AS run FROM edges)
    WHERE touched
    GROUP BY machine_id, run
)
SELECT
    r.machine_id, from_ts, to_ts, last_piece - pieces + 1 AS first_piece, last_piece, pieces,
    count(DISTINCT log_id) AS episodes, list_sort(list(DISTINCT anomaly_type)) AS fault_types,
    count(result) // episodes AS inspected, count(*) FILTER (result = 'nok') // episodes AS rejects
FROM runs r
JOIN faults f ON f.machine_id = r.machine_id AND start_ts <= to_ts AND end_ts > from_ts
LEFT JOIN clean_inspections i ON i.machine_id = r.machine_id AND from_ts < ts AND ts <= to_ts
WHERE pieces > 0
GROUP BY r.machine_id, from_ts, to_ts, last_piece, pieces
