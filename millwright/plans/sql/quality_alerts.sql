-- Machine-hours with a yield below nine in ten.
SELECT *, 'warning' AS alert_level FROM hourly_yield WHERE 10 * good < 9 * inspected
