-- Running hours since the last maintenance, at the end of each interval.
WITH numbered AS (
    SELECT *, count(*) FILTER (status = 'maintenance') OVER (
        PARTITION BY machine_id ORDER BY seq
    ) AS maintenance_no
    FROM timed_intervals
)
SELECT
    machine_id, seq, status, end_ts, maintenance_no,
    sum(if(status = 'running', us, 0)) OVER (
        PARTITION BY machine_id, maintenance_no ORDER BY seq
    ) / 3.6e9 AS running_hours
FROM numbered
