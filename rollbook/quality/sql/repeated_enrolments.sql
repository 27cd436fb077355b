-- Uses: enrolment_matches
SELECT school_number, school_year, semester, student_code, stage, sace_code, count(*) AS enrolment_rows,
       count(DISTINCT school_class_code) AS class_count,
       if(class_count > 1, 'several_classes', 'same_class') AS cause
FROM enrolment_matches
WHERE NOT swd AND student_code IS NOT NULL AND stage IS NOT NULL
GROUP BY school_number, school_year, semester, student_code, stage, sace_code
HAVING count(*) > 1
