-- Uses: census_students AS students, enrolment_matches
SELECT school_number, school_year, semester, student_code, registration_number, stage, sace_code, credits,
       class_number, school_class_code, results_due
FROM enrolment_matches
WHERE NOT swd
