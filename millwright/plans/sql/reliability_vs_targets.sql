-- Observed reliability per machine against its targets.
WITH outages AS (
    SELECT *, CASE
        WHEN status <> 'unplanned_downtime' OR is_open THEN NULL
        WHEN next_status <> 'maintenance' THEN us
        WHEN NOT lead(is_open) OVER w THEN us + lead(us) OVER w
    END AS outage_us
    FROM timed_intervals
    WINDOW w AS (PARTITION BY machine_id ORDER BY seq)
),
observed AS (
    SELECT
        machine_id, count(*) FILTER (status = 'unplanned_downtime') AS failures,
        sum(if(status = 'running', us, 0)) / 3.6e9 / nullif(failures, 0) AS mtbf_hours,
        avg(outage_us) / 3.6e9 AS mttr_hours,
        sum(if(status = 'running', us, 0)) / nullif(sum(if(is_scheduled, us, 0)), 0) AS uptime
    FROM outages
    GROUP BY machine_id
)
SELECT
    o.*, o.mtbf_hours / nullif(m.mtbf_hours, 0) AS mtbf_vs_target,
    o.mttr_hours / nullif(m.mttr_hours, 0) AS mttr_vs_target,
    uptime / nullif(base_uptime, 0) AS uptime_vs_target
FROM observed o LEFT JOIN registered_machines m USING (machine_id)
