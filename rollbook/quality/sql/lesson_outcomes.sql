-- Uses: lesson_entries
WITH paths AS (
    SELECT *, teacher_pos IS NOT NULL AND bos_class_code IS NOT NULL AS accredited,
           accredited AND bos_class_code NOT LIKE '%SWD%' AS mainstream,
           mainstream AND bos_class_code[1:1] || '/' || semester IN ('1/1', '1/2', '2/1') AS filed
    FROM lesson_entries
    LEFT JOIN class_names USING (school_number, school_year, semester, class_code)
    LEFT JOIN timetable_slots USING (school_number, school_year, semester, class_name_id)
    LEFT JOIN teachers USING (school_number, school_year, semester, teacher_id)
), entries AS (
    SELECT school_number, school_year, semester,
           CASE WHEN count(class_pos) = 0 THEN 'unknown_class'
                WHEN count(slot_pos) = 0 THEN 'unscheduled'
                WHEN count(teacher_pos) = 0 THEN 'no_teacher'
                WHEN NOT bool_or(accredited) THEN 'not_accredited'
                WHEN NOT bool_or(mainstream) THEN 'swd'
                WHEN NOT bool_or(filed) THEN 'not_filed'
                ELSE 'filed' END AS outcome
    FROM paths
    GROUP BY school_number, school_year, semester, student_pos, lesson_no
)
SELECT *, count(*) AS lesson_count FROM entries GROUP BY ALL
