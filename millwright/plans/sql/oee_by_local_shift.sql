-- Effectiveness per machine and shift on the Berlin wall clock.
SELECT
    machine_id, shift_date, shift_no, scheduled_s, run_s, cycles, good, inspected,
    availability, performance, quality, oee, target_efficiency,
    opens AS shift_start, closes AS shift_end
FROM oee_by_bucket
WHERE grain = 'local_shift'
