-- The students table with the changes made before the census applied to its lesson lists.
-- Uses: counted_changes
WITH deciding AS (
    SELECT *
    FROM counted_changes
    WHERE changed_at < TIMESTAMPTZ '2025-08-31 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY school_number, school_year, semester, student_code, class_code
        ORDER BY changed_at DESC, change_id DESC
    ) = 1
), held AS (
    SELECT *, unnest(lessons).class_code AS class_code FROM students
), drops AS (
    SELECT school_number, school_year, semester, student_code, list(class_code) AS dropped
    FROM deciding
    WHERE change_kind = 'drop'
    GROUP BY ALL
), adds AS (
    SELECT school_number, school_year, semester, student_code,
           list({'class_code': class_code} ORDER BY changed_at, change_id) AS added
    FROM deciding
    ANTI JOIN held USING (school_number, school_year, semester, student_code, class_code)
    WHERE change_kind = 'add'
    GROUP BY ALL
)
SELECT student_pos, school_number, school_year, semester, student_code, bos_code,
       list_concat(
           [entry FOR entry IN lessons IF NOT coalesce(list_contains(dropped, entry.class_code), false)],
           CASE student_pos WHEN min(student_pos) OVER (
               PARTITION BY school_number, school_year, semester, student_code
           ) THEN added END
       ) AS lessons
FROM students
LEFT JOIN drops USING (school_number, school_year, semester, student_code)
LEFT JOIN adds USING (school_number, school_year, semester, student_code)
