-- Every exam of a term with its number of students, and the other exams that any of them sits.
-- Uses: certificate_enrolments
WITH entries AS (
    SELECT DISTINCT school_number, school_year, semester, student_code, stage, sace_code FROM certificate_enrolments
)
SELECT school_number, school_year, semester, own.stage, own.sace_code, count(DISTINCT student_code) AS student_count,
       coalesce(
           list(DISTINCT {'stage': other.stage, 'sace_code': other.sace_code})
               FILTER (other.stage <> own.stage OR other.sace_code <> own.sace_code),
           []
       ) AS clashes
FROM entries AS own JOIN entries AS other USING (school_number, school_year, semester, student_code)
GROUP BY ALL
