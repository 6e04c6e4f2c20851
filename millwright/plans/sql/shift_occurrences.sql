-- Each registered machine's shifts on its active days, as wall-clock times.
WITH entries AS (
    SELECT machine_id, unnest(shift_schedule) AS entry, generate_subscripts(shift_schedule, 1) AS shift_no
    FROM machine_registry SEMI JOIN registered_machines USING (machine_id)
)
SELECT
    machine_id, midnight::DATE AS shift_date, shift_no::INTEGER AS shift_no,
    entry.efficiency AS target_efficiency,
    shift_date + try_cast(entry.start_time AS TIME) AS opens,
    shift_date + (entry.end_time <= entry.start_time)::INTEGER + try_cast(entry.end_time AS TIME) AS closes
FROM entries JOIN active_days USING (machine_id)
WHERE regexp_full_match(entry.start_time, '([01]\d|2[0-3]):[0-5]\d')
    AND regexp_full_match(entry.end_time, '([01]\d|2[0-3]):[0-5]\d')
