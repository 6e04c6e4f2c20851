-- Effectiveness of every bucket that holds interval time, a counter value or an inspection.
WITH facts AS (
    SELECT
        b.*, status, is_scheduled,
        epoch_us(least(end_ts, closes)) - epoch_us(greatest(start_ts, opens)) AS overlap
    FROM oee_buckets b JOIN timed_intervals USING (machine_id)
    WHERE overlap > 0
    UNION ALL BY NAME
    SELECT b.*, delta FROM oee_buckets b JOIN cycle_deltas USING (machine_id)
    WHERE opens <= ts AND ts < closes
    UNION ALL BY NAME
    SELECT b.*, result FROM oee_buckets b JOIN clean_inspections USING (machine_id)
    WHERE opens <= ts AND ts < closes
),
parts AS (
    SELECT
        grain, machine_id, shift_date, shift_no, target_efficiency, opens, closes,
        coalesce(sum(overlap) FILTER (is_scheduled), 0) / 1e6 AS scheduled_s,
        coalesce(sum(overlap) FILTER (status = 'running'), 0) / 1e6 AS run_s,
        coalesce(sum(delta), 0)::BIGINT AS cycles,
        count(*) FILTER (result = 'ok') AS good, count(result) AS inspected
    FROM facts
    GROUP BY ALL
)
SELECT
    parts.*, run_s / nullif(scheduled_s, 0) AS availability,
    cycles * cycle_time / nullif(run_s, 0) AS performance,
    coalesce(good / nullif(inspected, 0), 1) AS quality,
    CASE
        WHEN scheduled_s = 0 THEN NULL
        WHEN run_s = 0 THEN 0
        ELSE availability * performance * quality
    END AS oee
FROM parts LEFT JOIN registered_machines USING (machine_id)
