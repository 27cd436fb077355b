-- Uses: save_enrolments, checked_files
WITH numbers AS (
    SELECT DISTINCT * EXCLUDE (student_code) FROM save_enrolments WHERE stage IS NOT NULL
), classes AS (
    SELECT school_number, school_year, semester, stage, sace_code, credits, school_class_code,
           min({'received_at': received_at, 'file_id': file_id, 'class_number': class_number}) AS debut,
           max(class_number) FILTER (status = 'current') AS current_number
    FROM numbers JOIN checked_files USING (file_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (debut, current_number), debut.file_id AS first_file_id,
       row_number() OVER (
           PARTITION BY school_number, school_year, semester, stage, sace_code, credits ORDER BY debut
       )::INT AS stable_number,
       current_number
FROM classes
