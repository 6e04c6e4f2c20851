-- The instant of every well-formed time text in the three feeds.
SELECT DISTINCT event_time, try_cast(event_time[:-2] AS TIMESTAMP) AS ts
FROM (
    SELECT event_time FROM machine_events
    UNION ALL SELECT event_time FROM sensor_metrics
    UNION ALL SELECT event_time FROM quality_events
)
WHERE regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.(\d{3}){1,2}Z')
    AND year(ts) > 0
