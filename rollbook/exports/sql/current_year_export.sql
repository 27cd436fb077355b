-- Uses: export_bundle, upload_readiness
WITH sizes AS (
    SELECT school_number, school_year, count(DISTINCT file_name)::INT AS file_count,
           count(*) FILTER (line_no > 0 AND file_name = 'TeacherImport.csv') AS teacher_rows,
           count(*) FILTER (line_no > 0 AND file_name LIKE '%CLASSIMP.csv') AS class_rows,
           count(*) FILTER (line_no > 0 AND file_name LIKE '%ENRLIMP.csv') AS enrolment_rows,
           count(*) FILTER (line_no > 0 AND file_name = 'Duplicate_Classes.csv') AS duplicate_rows
    FROM export_bundle
    GROUP BY ALL
), registered AS (
    SELECT school_number, school_year, count(DISTINCT semester) AS semesters
    FROM students
    WHERE bos_code IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT school_number, 2025 AS school_year FROM schools WHERE channel = 'files'
    UNION SELECT school_number, 2025 FROM timetable_files
)
SELECT school_number, school_year, file_count IS NOT NULL AS exported, file_count, teacher_rows,
       sizes.class_rows, enrolment_rows, duplicate_rows, ready AS codes_ok,
       CASE WHEN exported THEN coalesce(semesters, 0) < 2 END AS no_registration_numbers
FROM expected
LEFT JOIN sizes USING (school_number, school_year)
LEFT JOIN upload_readiness USING (school_number, school_year)
LEFT JOIN registered USING (school_number, school_year)
