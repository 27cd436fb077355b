WITH gaps AS (
    SELECT *, changed_at - INTERVAL 30 MINUTES > lag(changed_at) OVER (
        PARTITION BY school_number, school_year, semester ORDER BY changed_at
    ) AS after_pause
    FROM (SELECT DISTINCT * FROM lesson_changes)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY school_number, school_year, semester ORDER BY changed_at
    ) AS session_no
    FROM gaps
)
SELECT school_number, school_year, semester, min(changed_at) AS first_changed_at,
       max(changed_at) AS last_changed_at, count(*) AS change_count
FROM numbered
GROUP BY school_number, school_year, semester, session_no
