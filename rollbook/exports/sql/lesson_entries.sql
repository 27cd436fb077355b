-- One row per entry of a student's lesson list.
SELECT student_pos, school_number, school_year, semester, student_code, bos_code,
       generate_subscripts(lessons, 1)::INT AS lesson_no, unnest(lessons).class_code AS class_code
FROM students
