-- Reject rates per tenth of wear.
WITH worn AS (
    SELECT result, if(operating_hours > 168, 1, operating_hours / 168) AS wear
    FROM clean_inspections ASOF LEFT JOIN reported_hours USING (machine_id, ts)
)
SELECT
    if(wear IS NULL, NULL, least(9, greatest(0, floor(10 * wear))))::INTEGER AS wear_bin,
    count(*) AS inspected, count(*) FILTER (result = 'nok') AS rejects,
    rejects / inspected AS reject_rate, avg(0.05 + 0.15 * wear) AS expected_rate
FROM worn
GROUP BY wear_bin
