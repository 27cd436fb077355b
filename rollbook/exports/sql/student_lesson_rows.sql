-- Uses: lesson_entries
SELECT student_pos, coalesce(lesson_no, 0) AS lesson_no, s.school_number, s.school_year, s.semester,
       s.student_code, coalesce(s.bos_code, '') AS registration_number, class_code
FROM students s
LEFT JOIN lesson_entries USING (student_pos)
