-- The mainstream Stage 1 and 2 enrolment rows of students who have a real registration number.
-- Uses: enrolment_matches
SELECT *
FROM enrolment_matches
WHERE NOT swd AND stage IN (1, 2) AND regexp_full_match(registration_number, '[0-9]+[A-Z]')
