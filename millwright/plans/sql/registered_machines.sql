-- Registry entries that have all required fields, flattened and with default limits.
SELECT
    machine_id, machine_name, upper(machine_type) AS machine_type, line_name,
    specs.optimal_rpm AS rated_speed, specs.max_rpm AS max_rpm, specs.cycle_time AS cycle_time,
    'operator_' || machine_id AS operator_id, 'day' AS shift,
    coalesce(specs.max_temperature, 85) AS max_temperature,
    coalesce(specs.optimal_temperature, 65) AS optimal_temperature,
    coalesce(specs.max_vibration, 5) AS max_vibration,
    coalesce(specs.optimal_vibration, 1.5) AS optimal_vibration,
    coalesce(specs.max_pressure, 8) AS max_pressure,
    coalesce(specs.optimal_pressure, 6.5) AS optimal_pressure,
    coalesce(reliability.failure_injection_rate, 0.05) AS failure_injection_rate,
    reliability.base_uptime AS base_uptime,
    reliability.mtbf_hours AS mtbf_hours,
    reliability.mttr_hours AS mttr_hours
FROM machine_registry
WHERE machine_type IS NOT NULL AND specs.optimal_rpm IS NOT NULL AND specs.cycle_time IS NOT NULL
