-- Uses: certificate_enrolments
WITH yearly AS (
    SELECT stage, sace_code, school_year, count(DISTINCT (school_number, student_code)) AS student_count,
           count(DISTINCT school_number) AS school_count
    FROM certificate_enrolments
    GROUP BY ALL
)
SELECT a.*, b.student_count AS previous_count, a.student_count / b.student_count AS growth_ratio
FROM yearly a
LEFT JOIN yearly b ON b.stage = a.stage AND b.sace_code = a.sace_code AND b.school_year = a.school_year - 1
