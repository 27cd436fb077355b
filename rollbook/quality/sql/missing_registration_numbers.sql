-- Uses: enrolment_matches
WITH known AS (
    SELECT school_number, student_code,
           arg_max(bos_code, [school_year, semester, student_pos]) AS known_number
    FROM students
    WHERE regexp_full_match(bos_code, '[0-9]+[A-Z]')
    GROUP BY ALL
)
SELECT school_number, school_year, semester, student_code, count(*) AS enrolment_rows, known_number
FROM enrolment_matches
LEFT JOIN known USING (school_number, student_code)
WHERE NOT swd AND regexp_full_match(registration_number, ' *')
GROUP BY ALL
