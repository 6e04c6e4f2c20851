-- Effectiveness per line and day, with all totals.
WITH parts AS (
    SELECT
        ['line_day', 'line', 'day', 'plant'][grouping(line_name, shift_date) + 1] AS level,
        line_name, shift_date, count(DISTINCT machine_id) AS machines,
        sum(scheduled_s) AS scheduled_s, sum(run_s) AS run_s, sum(cycles)::BIGINT AS cycles,
        sum(good)::BIGINT AS good, sum(inspected)::BIGINT AS inspected,
        sum(cycles * cycle_time) AS ideal_s
    FROM oee_by_shift JOIN registered_machines USING (machine_id)
    GROUP BY CUBE (line_name, shift_date)
)
SELECT
    * EXCLUDE (ideal_s), run_s / nullif(scheduled_s, 0) AS availability,
    ideal_s / nullif(run_s, 0) AS performance, coalesce(good / nullif(inspected, 0), 1) AS quality,
    CASE
        WHEN scheduled_s = 0 THEN NULL
        WHEN run_s = 0 THEN 0
        ELSE availability * performance * quality
    END AS oee
FROM parts
WHERE machines > 0
