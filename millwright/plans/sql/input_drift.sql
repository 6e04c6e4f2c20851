-- The population stability index of each date from 2025-03-31 on, against all earlier running values.
WITH running AS (
    SELECT machine_type, sensor, ts::DATE AS reading_date, sensor_value
    FROM sensor_values JOIN registered_machines USING (machine_id)
    WHERE status = 'running'
),
sorted AS (
    SELECT machine_type, sensor, list(sensor_value ORDER BY sensor_value) AS earlier
    FROM running WHERE reading_date < DATE '2025-03-31' GROUP BY ALL
),
tenths AS (
    SELECT machine_type, sensor, [earlier[(k * len(earlier) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM sorted
),
periods AS (
    SELECT
        machine_type, sensor, if(reading_date >= DATE '2025-03-31', reading_date, NULL) AS day,
        count(*) AS n, avg(sensor_value) AS mean,
        histogram(len([edge FOR edge IN edges IF edge < sensor_value])) AS bins
    FROM running LEFT JOIN tenths USING (machine_type, sensor)
    GROUP BY ALL
),
shared AS (SELECT *, [greatest(bins[bin] / n, 1e-4) FOR bin IN range(10)] AS shares FROM periods)
SELECT
    machine_type, sensor, a.day AS reading_date, a.n AS value_count, a.mean AS value_mean,
    coalesce(b.n, 0) AS baseline_count, b.mean AS baseline_mean,
    list_sum([(a.shares[k] - b.shares[k]) * ln(a.shares[k] / b.shares[k]) FOR k IN range(1, 11)]) AS psi,
    psi > 0.25 AS has_drifted
FROM shared a LEFT JOIN (SELECT * FROM shared WHERE day IS NULL) b USING (machine_type, sensor)
WHERE a.day IS NOT NULL
