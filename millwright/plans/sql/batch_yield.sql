-- Yield per batch and per inspector.
SELECT
    level, group_id, count(*) AS inspected, count(*) FILTER (result = 'ok') AS good,
    good / inspected AS quality, count(DISTINCT machine_id) AS machines
FROM (
    SELECT
        'batch' AS level, machine_id, result,
        coalesce(nullif(batch_id, ''), 'batch_' || floor(epoch_us(ts) / 3.6e9)::BIGINT) AS group_id
    FROM clean_inspections
    UNION ALL
    SELECT 'inspector', machine_id, result, inspector_id FROM clean_inspections
)
GROUP BY level, group_id
