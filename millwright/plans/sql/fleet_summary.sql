-- Fleet totals with subtotals by line and type.
SELECT
    CASE grouping(line_name, machine_type)
        WHEN 0 THEN 'line_type' WHEN 1 THEN 'line' ELSE 'fleet'
    END AS level,
    line_name, machine_type, count(*) AS machines,
    coalesce(sum(total_cycles), 0)::BIGINT AS total_cycles,
    coalesce(sum(good_parts + bad_parts), 0)::BIGINT AS inspected,
    coalesce(sum(good_parts), 0)::BIGINT AS good_parts, coalesce(sum(bad_parts), 0)::BIGINT AS bad_parts,
    coalesce(100 * sum(good_parts) / nullif(inspected, 0), 0) AS quality_rate
FROM machine_statistics LEFT JOIN registered_machines USING (machine_id)
GROUP BY ROLLUP (line_name, machine_type)
