-- The three machines per line that miss their shift targets most.
WITH compared AS (
    SELECT
        machine_id, round(oee, 9) < target_efficiency AS is_missed,
        row_number() OVER (PARTITION BY machine_id ORDER BY shift_date, shift_no) AS n
    FROM oee_by_shift
    WHERE is_missed IS NOT NULL
),
streaks AS (
    SELECT *, n - max(if(is_missed, 0, n)) OVER (PARTITION BY machine_id ORDER BY n) AS streak FROM compared
),
records AS (
    SELECT
        machine_id, count(*) AS shifts, count(*) FILTER (is_missed) AS missed,
        max(streak) AS longest_streak
    FROM streaks
    GROUP BY ALL
)
SELECT
    line_name,
    (row_number() OVER (
        PARTITION BY line_name ORDER BY missed DESC, longest_streak DESC, machine_id
    ))::INTEGER AS place,
    records.*
FROM records JOIN registered_machines USING (machine_id)
WHERE missed > 0
QUALIFY place <= 3
