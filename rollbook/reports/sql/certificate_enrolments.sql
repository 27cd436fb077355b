-- The mainstream Stage 1 and 2 enrolment rows of students who have a code.
-- Uses: enrolment_matches
SELECT * FROM enrolment_matches WHERE NOT swd AND stage IN (1, 2) AND student_code IS NOT NULL
