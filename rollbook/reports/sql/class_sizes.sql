-- Uses: enrolment_matches
SELECT school_number, school_year, semester, swd, stage, sace_code, credits, school_class_code, class_number,
       count(DISTINCT student_code) AS student_count, count(*) AS enrolment_rows
FROM enrolment_matches
GROUP BY ALL
