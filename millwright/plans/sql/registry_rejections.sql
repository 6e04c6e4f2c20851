-- Each required field that a registry entry lacks.
SELECT machine_id, machine_name, line_name, missing_field
FROM machine_registry, unnest([
    if(machine_type IS NULL, 'machine_type', NULL),
    if(specs.optimal_rpm IS NULL, 'specs.optimal_rpm', NULL),
    if(specs.cycle_time IS NULL, 'specs.cycle_time', NULL)
]) fields (missing_field)
WHERE missing_field IS NOT NULL
