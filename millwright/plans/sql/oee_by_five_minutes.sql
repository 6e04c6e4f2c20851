-- Effectiveness per machine and five minutes.
SELECT
    machine_id, opens AS window_start, scheduled_s, run_s, cycles, good, inspected,
    availability, performance, quality, oee
FROM oee_by_bucket
WHERE grain = 'five_minutes'
