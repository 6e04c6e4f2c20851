-- The five greatest causes of lost time per machine.
WITH causes AS (
    SELECT machine_id, status, reason, count(*) AS stops, sum(us) AS lost_us
    FROM timed_intervals
    WHERE status <> 'running'
    GROUP BY ALL
    HAVING sum(us) > 0
)
SELECT
    machine_id, (row_number() OVER ranking)::INTEGER AS place, status, reason, stops,
    lost_us / 1e6 AS lost_s,
    lost_us / sum(lost_us) OVER (PARTITION BY machine_id) AS share,
    sum(lost_us) OVER ranking / sum(lost_us) OVER (PARTITION BY machine_id) AS cumulative_share
FROM causes
WINDOW ranking AS (PARTITION BY machine_id ORDER BY lost_us DESC, status, reason NULLS FIRST)
QUALIFY place <= 5
