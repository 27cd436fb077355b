-- Uses: lesson_entries
SELECT school_number, school_year, semester, 'lesson_class' AS link, class_code AS missing_value,
       count(*) AS reference_count
FROM lesson_entries ANTI JOIN class_names USING (school_number, school_year, semester, class_code)
GROUP BY ALL
UNION ALL
SELECT school_number, school_year, semester, 'slot_class', class_name_id, count(*)
FROM timetable_slots ANTI JOIN class_names USING (school_number, school_year, semester, class_name_id)
GROUP BY ALL
UNION ALL
SELECT school_number, school_year, semester, 'slot_teacher', teacher_id, count(*)
FROM timetable_slots ANTI JOIN teachers USING (school_number, school_year, semester, teacher_id)
GROUP BY ALL
