-- Effectiveness per machine and UTC shift.
SELECT
    machine_id, shift_date, shift_no, scheduled_s, run_s, cycles, good, inspected,
    availability, performance, quality, oee, target_efficiency
FROM oee_by_bucket
WHERE grain = 'shift'
