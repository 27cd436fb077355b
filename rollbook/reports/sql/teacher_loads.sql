-- Uses: lesson_entries
SELECT school_number, school_year, semester, teacher_id, count(DISTINCT slot_pos) AS slot_count,
       count(DISTINCT class_name_id) FILTER (class_pos IS NOT NULL) AS class_count,
       count(DISTINCT class_name_id) FILTER (bos_class_code IS NOT NULL) AS accredited_class_count,
       count(DISTINCT student_code) AS student_count
FROM teachers
LEFT JOIN timetable_slots USING (school_number, school_year, semester, teacher_id)
LEFT JOIN class_names USING (school_number, school_year, semester, class_name_id)
LEFT JOIN lesson_entries USING (school_number, school_year, semester, class_code)
WHERE teacher_id IS NOT NULL
GROUP BY ALL
