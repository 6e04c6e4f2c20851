-- Throughput, lag and skipped offsets per topic, partition and hour.
WITH measured AS (
    SELECT
        topic, partition_no, broker_ts, strlen(payload) AS size,
        record_offset - 1 - lag(record_offset) OVER (
            PARTITION BY topic, partition_no ORDER BY record_offset
        ) AS skipped,
        CASE
            WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.(\d{3}){1,2}Z')
            THEN (epoch_us(broker_ts) - epoch_us(try_cast(event_time[:-2] AS TIMESTAMP))) / 1e6
        END AS lag_s
    FROM bronze_records LEFT JOIN decoded_records USING (topic, partition_no, record_offset)
)
SELECT
    topic, partition_no, date_trunc('hour', broker_ts) AS window_start, count(*) AS records,
    coalesce(sum(size), 0)::BIGINT AS payload_bytes,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
    count(lag_s) AS timed_records, count(*) FILTER (lag_s > 600) AS late_records,
    avg(lag_s) AS mean_lag_s, max(lag_s) AS max_lag_s
FROM measured
GROUP BY ALL
