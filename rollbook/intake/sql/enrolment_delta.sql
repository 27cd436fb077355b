-- Uses: save_enrolments, save_steps
WITH earlier AS (
    SELECT new_file_id, student_code, school_class_code, stage, sace_code, credits
    FROM save_steps JOIN save_enrolments ON file_id = old_file_id
), later AS (
    SELECT new_file_id, student_code, school_class_code, stage, sace_code, credits
    FROM save_steps JOIN save_enrolments ON file_id = new_file_id
)
SELECT school_number, school_year, semester, student_code, school_class_code, stage, sace_code, credits,
       difference, old_file_id, new_file_id
FROM (
    SELECT *, 'added' AS difference FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'withdrawn' FROM (FROM earlier EXCEPT FROM later)
)
JOIN save_steps USING (new_file_id)
WHERE status = 'current'
