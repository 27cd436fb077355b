WITH records AS (
    SELECT 'teacher_id' AS key_name, teacher_pos AS record_pos, school_number, school_year, semester,
           teacher_id AS key_value, json_array(staff_code, first_name, last_name, salutation) AS content
    FROM teachers
    UNION ALL
    SELECT unnest(['class_name_id', 'class_code']), class_pos, school_number, school_year, semester,
           unnest([class_name_id, class_code]),
           json_array(class_name_id, class_code, subject_code, bos_class_code)
    FROM class_names
    UNION ALL
    SELECT unnest(['student_code', 'bos_code']), student_pos, school_number, school_year, semester,
           unnest([student_code, bos_code]), json_array(student_code, bos_code, lessons)
    FROM students
)
SELECT * EXCLUDE (content), count(*) OVER same_key AS record_count,
       count(DISTINCT content) OVER same_key > 1 AS conflicting
FROM records
WHERE key_value IS NOT NULL
WINDOW same_key AS (PARTITION BY key_name, school_number, school_year, semester, key_value)
QUALIFY record_count > 1
