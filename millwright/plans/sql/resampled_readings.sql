-- Each machine's sensors at full minutes, interpolated over gaps of up to ten minutes.
WITH points AS (
    SELECT machine_id, sensor, epoch_us(ts) AS us, avg(sensor_value) AS v FROM sensor_values GROUP BY ALL
),
linked AS (
    SELECT *, lead(us) OVER series AS next_us, lead(v) OVER series AS next_v
    FROM points
    WINDOW series AS (PARTITION BY machine_id, sensor ORDER BY us)
),
minutes AS (
    SELECT *, unnest(range(
        (us + 59999999) // 60000000 * 60000000, if(next_us - us <= 600e6, next_us, us + 1), 60000000
    )) AS grid
    FROM linked
),
filled AS (
    SELECT *, if(grid = us, v, v + (next_v - v) * (grid - us) / (next_us - us)) AS x FROM minutes
)
SELECT
    machine_id, make_timestamp(grid) AS grid_ts,
    max(x) FILTER (sensor = 'temperature') AS temperature,
    max(x) FILTER (sensor = 'vibration') AS vibration,
    max(x) FILTER (sensor = 'speed_rpm') AS speed_rpm,
    max(x) FILTER (sensor = 'pressure') AS pressure,
    max(x) FILTER (sensor = 'power_consumption') AS power_consumption
FROM filled
GROUP BY ALL
