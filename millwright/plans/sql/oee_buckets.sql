-- The spans over which effectiveness is reported, at four grains.
SELECT 'shift' AS grain, * FROM shift_occurrences
UNION ALL BY NAME
SELECT 'local_shift' AS grain, * EXCLUDE (bounds) REPLACE (bounds[1] AS opens, bounds[2] AS closes)
FROM (
    SELECT *, list_transform([opens, closes], lambda wall:
        timezone('UTC', timezone('Europe/Berlin', wall)) - if(
            timezone('Europe/Berlin', timezone('Europe/Berlin', wall) - INTERVAL 1 HOUR) = wall,
            INTERVAL 1 HOUR, INTERVAL 0 HOUR
        )
    ) AS bounds
    FROM shift_occurrences
)
UNION ALL BY NAME
SELECT grain, machine_id, opens, opens + width AS closes
FROM active_days,
    (VALUES ('hour', INTERVAL 1 HOUR), ('five_minutes', INTERVAL 5 MINUTE)) grains (grain, width),
    unnest(range(midnight, midnight + INTERVAL 1 DAY, width)) windows (opens)
