-- Seconds and share of time per machine, shift and status.
WITH totals AS (
    SELECT
        machine_id, shift_date, shift_no, status,
        sum(epoch_us(least(end_ts, closes)) - epoch_us(greatest(start_ts, opens))) AS us
    FROM state_intervals JOIN shift_occurrences USING (machine_id)
    WHERE greatest(start_ts, opens) < least(end_ts, closes)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (us), us / 1e6 AS duration_s,
    us / sum(us) OVER (PARTITION BY machine_id, shift_date, shift_no) AS share
FROM totals
