-- Uses: enrolment_matches
SELECT * EXCLUDE (school_number, swd, place) FROM enrolment_matches WHERE NOT swd
