-- Every lesson that was ever held or changed, and whether it is held in the end.
-- Uses: counted_changes, opening_lessons
WITH deciding AS (
    SELECT *
    FROM counted_changes
    QUALIFY row_number() OVER (
        PARTITION BY school_number, school_year, semester, student_code, class_code
        ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT school_number, school_year, semester, student_code, class_code,
       coalesce(change_kind, 'add') = 'add' AS held, opening IS NOT NULL AS in_opening_list,
       change_id AS last_change_id, changed_at AS last_changed_at
FROM opening_lessons
FULL JOIN deciding USING (school_number, school_year, semester, student_code, class_code)
