-- Seconds and share of time per machine, date and status.
WITH totals AS (
    SELECT
        machine_id, opens::DATE AS state_date, status,
        sum(epoch_us(least(end_ts, opens + INTERVAL 1 DAY)) - epoch_us(greatest(start_ts, opens))) AS us
    FROM state_intervals, unnest(range(start_ts::DATE::TIMESTAMP, end_ts, INTERVAL 1 DAY)) dates (opens)
    WHERE duration_s > 0
    GROUP BY ALL
)
SELECT
    machine_id, state_date, status, us / 1e6 AS duration_s,
    us / sum(us) OVER (PARTITION BY machine_id, state_date) AS share
FROM totals
