-- Broker records, each once.
SELECT DISTINCT
    topic, partition_no, record_offset, make_timestamp(epoch_us(broker_ts)) AS broker_ts,
    record_key, payload, make_timestamp(epoch_us(broker_ts))::DATE AS ingest_date
FROM topic_records
