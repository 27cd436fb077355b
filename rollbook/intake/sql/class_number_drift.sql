-- Uses: save_enrolments, save_steps
WITH numbers AS (SELECT DISTINCT * EXCLUDE (student_code) FROM save_enrolments)
SELECT school_number, school_year, semester, old_file_id, new_file_id, a.stage, a.sace_code, a.credits,
       a.school_class_code, a.class_number AS old_class_number, b.class_number AS new_class_number
FROM save_steps
JOIN numbers a ON a.file_id = old_file_id
JOIN numbers b ON b.file_id = new_file_id AND b.stage = a.stage AND b.sace_code = a.sace_code
              AND b.credits = a.credits AND b.school_class_code = a.school_class_code
WHERE a.class_number <> b.class_number
