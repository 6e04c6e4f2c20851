-- Steps between readings that are longer than twice the machine's median step.
WITH steps AS (
    SELECT
        machine_id, lag(ts) OVER (PARTITION BY machine_id ORDER BY ts) AS gap_start, ts AS gap_end,
        epoch_us(gap_end) - epoch_us(gap_start) AS step
    FROM (SELECT DISTINCT machine_id, ts FROM clean_readings)
),
ticks AS (
    SELECT machine_id, list(step ORDER BY step)[(count(*) + 1) // 2] AS tick
    FROM steps
    WHERE step IS NOT NULL
    GROUP BY machine_id
)
SELECT
    machine_id, gap_start, gap_end, step / 1e6 AS gap_s, tick / 1e6 AS tick_s,
    step // tick - 1 AS missing_readings
FROM steps JOIN ticks USING (machine_id)
WHERE step > 2 * tick
