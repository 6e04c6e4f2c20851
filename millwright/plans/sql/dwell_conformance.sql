-- Each interval against the expected stay in its status.
SELECT
    machine_id, seq, status, duration_s, is_open, min_s, max_s,
    CASE
        WHEN duration_s > max_s THEN 'long'
        WHEN duration_s < min_s AND NOT is_open THEN 'short'
        ELSE 'ok'
    END AS verdict
FROM state_intervals
LEFT JOIN (
    VALUES ('warmup', 180, 420), ('running', 1800, 14400), ('setup', 300, 900),
        ('planned_downtime', 1800, 3600), ('unplanned_downtime', 600, 7200),
        ('maintenance', 7200, 18000), ('cooldown', 120, 300)
) bounds (status, min_s, max_s) USING (status)
