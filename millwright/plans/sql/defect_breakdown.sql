-- Rejects by machine and defect type, with all subtotals.
SELECT
    ['machine_defect', 'machine', 'defect', 'all'][grouping(machine_id, defect_type) + 1] AS level,
    machine_id, defect_type, count(*) AS rejects,
    avg(defect_severity) FILTER (defect_severity BETWEEN 1 AND 5) AS mean_severity,
    max(defect_severity) FILTER (defect_severity BETWEEN 1 AND 5) AS max_severity
FROM clean_inspections
WHERE result = 'nok'
GROUP BY CUBE (machine_id, defect_type)
HAVING count(*) > 0
