-- Uses: enrolment_matches
SELECT school_number, school_year, school_class_code, class_number, min(semester) AS first_semester
FROM enrolment_matches
WHERE NOT swd
GROUP BY ALL
