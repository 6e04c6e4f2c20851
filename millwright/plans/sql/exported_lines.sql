-- One line per broker record that has a payload.
SELECT topic, translate(payload, chr(13) || chr(10), '  ') AS line_text
FROM bronze_records
WHERE payload <> ''
