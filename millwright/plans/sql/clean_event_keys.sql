-- The key of every clean event of the three feeds.
SELECT kind, id, machine_id, ts FROM event_timeline
