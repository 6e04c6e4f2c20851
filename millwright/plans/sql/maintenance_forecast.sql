-- When each machine will be due for maintenance.
WITH latest AS (
    SELECT machine_id, max(ts) AS as_of, arg_max(operating_hours, ts) AS operating_hours
    FROM reported_hours
    GROUP BY ALL
),
shares AS (
    SELECT machine_id, sum(if(status = 'running', us, 0)) / nullif(sum(us), 0) AS running_share
    FROM timed_intervals
    GROUP BY ALL
)
SELECT
    latest.*, greatest(0, 159.6 - operating_hours) AS hours_left, running_share,
    if(hours_left = 0, 0, hours_left / nullif(running_share, 0)) AS due_in_hours,
    CASE
        WHEN due_in_hours <= 87600 THEN (as_of + to_microseconds((due_in_hours * 3.6e9)::BIGINT))::DATE
    END AS due_date
FROM latest LEFT JOIN shares USING (machine_id)
