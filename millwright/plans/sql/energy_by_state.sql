-- Energy per machine, date and status.
WITH held AS (
    SELECT *, least(
        300,
        (epoch_us(lead(ts, 1, ts) OVER history) - epoch_us(ts)) / 1e6
    ) AS span
    FROM readings_with_status
    WINDOW history AS (PARTITION BY machine_id ORDER BY ts, metric_id)
)
SELECT
    machine_id, ts::DATE AS reading_date, status, count(*) AS readings,
    sum(if(power_consumption IS NULL, 0, span)) AS covered_s,
    coalesce(sum(power_consumption * span), 0) / 3600 AS energy_kwh
FROM held
GROUP BY ALL
