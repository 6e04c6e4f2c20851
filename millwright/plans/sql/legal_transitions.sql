-- The edges of the state graph, whether each is timed, and its standard reason.
SELECT * FROM (
    VALUES
        ('idle', 'warmup', true, 'Starting production shift'),
        ('idle', 'maintenance', false, NULL),
        ('warmup', 'running', true, 'Machine ready for production'),
        ('warmup', 'unplanned_downtime', false, NULL),
        ('running', 'setup', false, 'Tool change required'),
        ('running', 'planned_downtime', false, 'Scheduled break'),
        ('running', 'unplanned_downtime', false, 'Unexpected failure'),
        ('running', 'maintenance', false, 'Preventive maintenance'),
        ('running', 'cooldown', false, 'End of shift'),
        ('setup', 'running', true, 'Setup completed'),
        ('setup', 'unplanned_downtime', false, NULL),
        ('planned_downtime', 'warmup', true, 'Resuming production'),
        ('unplanned_downtime', 'maintenance', false, 'Repair needed'),
        ('unplanned_downtime', 'warmup', false, 'Issue resolved'),
        ('maintenance', 'warmup', true, 'Maintenance completed'),
        ('cooldown', 'idle', true, 'Machine stopped')
) edges (source, target, timed, wording)
