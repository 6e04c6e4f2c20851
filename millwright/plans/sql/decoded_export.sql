-- The readings in the lines of the sensor export.
WITH parsed AS (
    SELECT *, CASE
        WHEN json_valid(line_text) THEN if(json_type(line_text) = 'OBJECT', line_text, NULL)
    END AS j
    FROM export_lines
    WHERE trim(line_text, ' ' || chr(9)) <> ''
)
SELECT
    file_name, line_no,
    j ->> 'metric_id' AS metric_id,
    j ->> 'machine_id' AS machine_id,
    j ->> 'timestamp' AS event_time,
    try_cast(json_extract(j, 'temperature')::VARCHAR AS DOUBLE) AS temperature,
    try_cast(json_extract(j, 'vibration')::VARCHAR AS DOUBLE) AS vibration,
    try_cast(json_extract(j, 'speed_rpm')::VARCHAR AS INTEGER) AS speed_rpm,
    try_cast(json_extract(j, 'pressure')::VARCHAR AS DOUBLE) AS pressure,
    try_cast(json_extract(j, 'power_consumption')::VARCHAR AS DOUBLE) AS power_consumption,
    try_cast(json_extract(j, 'operating_hours')::VARCHAR AS DOUBLE) AS operating_hours,
    if(j IS NULL, line_text, NULL) AS corrupt_line
FROM parsed
