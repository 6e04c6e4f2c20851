-- Fault starts per tick at risk, against the registry's rate.
SELECT
    machine_id, coalesce(healthy, 0) AS healthy_readings, coalesce(faulty, 0) AS faulty_readings,
    coalesce(starts, 0) AS faults, faults / nullif(faults + healthy_readings, 0) AS start_rate,
    failure_injection_rate AS declared_rate, start_rate / nullif(declared_rate, 0) AS rate_vs_declared
FROM (
    SELECT machine_id, count(*) FILTER (NOT is_anomaly) AS healthy, count(anomaly_type) AS faulty
    FROM reading_labels
    GROUP BY ALL
)
FULL JOIN (SELECT machine_id, count(*) AS starts FROM fault_episodes GROUP BY ALL) USING (machine_id)
JOIN registered_machines USING (machine_id)
