-- For each machine, the midnights from the day before its first event to the day after its last.
SELECT machine_id, unnest(range(
    (min(ts)::DATE - 1)::TIMESTAMP, (max(ts)::DATE + 2)::TIMESTAMP, INTERVAL 1 DAY
)) AS midnight
FROM clean_event_keys
GROUP BY machine_id
