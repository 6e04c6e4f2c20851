-- Each machine event with the shifts that cover it.
SELECT event_id, e.machine_id, ts, shift_no, shift_date, target_efficiency, shift
FROM clean_events e
LEFT JOIN shift_occurrences s ON s.machine_id = e.machine_id AND opens <= ts AND ts < closes
