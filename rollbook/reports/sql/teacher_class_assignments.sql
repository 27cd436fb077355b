WITH staff AS (
    SELECT DISTINCT school_number, school_year, teacher_id FROM teachers WHERE teacher_id IS NOT NULL
), classes AS (
    SELECT *
    FROM class_names
    QUALIFY row_number() OVER (
        PARTITION BY school_number, school_year, semester, class_name_id ORDER BY class_pos
    ) = 1
)
SELECT school_number, school_year, teacher_id, semester, class_name_id, class_code, subject_code,
       bos_class_code, count(slot_pos) AS slot_count
FROM staff
LEFT JOIN timetable_slots USING (school_number, school_year, teacher_id)
LEFT JOIN classes USING (school_number, school_year, semester, class_name_id)
GROUP BY ALL
