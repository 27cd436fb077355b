WITH listed AS (
    SELECT DISTINCT school_number, school_year, semester, student_code, true AS is_listed FROM students
)
SELECT change_id, school_number, school_year, semester, student_code, class_code,
       CASE WHEN coalesce(change_kind, '') NOT IN ('add', 'drop') THEN 'bad_kind'
            WHEN student_code IS NULL OR class_code IS NULL THEN 'missing_code'
            WHEN is_listed IS NULL THEN 'unknown_student'
            WHEN class_pos IS NULL THEN 'unknown_class'
            ELSE 'accepted' END AS status,
       CASE status WHEN 'accepted' THEN class_names.bos_class_code END AS bos_class_code
FROM lesson_changes
LEFT JOIN listed USING (school_number, school_year, semester, student_code)
LEFT JOIN class_names USING (school_number, school_year, semester, class_code)
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY class_pos) = 1
