-- Uses: counted_changes, opening_lessons
WITH events AS (
    SELECT *, 'add' AS change_kind FROM opening_lessons
    UNION ALL BY NAME SELECT * FROM counted_changes
), turns AS (
    SELECT *
    FROM events
    QUALIFY change_kind <> lag(change_kind, 1, 'drop') OVER (
        PARTITION BY school_number, school_year, semester, student_code, class_code
        ORDER BY changed_at NULLS FIRST, change_id
    )
)
SELECT school_number, school_year, semester, student_code, class_code,
       (count(*) FILTER (change_kind = 'add') OVER in_order)::INT AS spell_no,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM turns
WINDOW in_order AS (
    PARTITION BY school_number, school_year, semester, student_code, class_code
    ORDER BY changed_at NULLS FIRST, change_id
)
QUALIFY change_kind = 'add'
