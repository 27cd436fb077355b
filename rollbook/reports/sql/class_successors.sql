-- Uses: certificate_enrolments
WITH rolls AS (
    SELECT *, count(*) OVER (
        PARTITION BY school_number, school_year, semester, stage, sace_code, credits, school_class_code
    ) AS size
    FROM (
        SELECT DISTINCT school_number, school_year, semester, stage, sace_code, credits, school_class_code,
               class_number, student_code
        FROM certificate_enrolments
    )
), candidates AS (
    SELECT school_number, school_year, stage, sace_code, credits, a.school_class_code, a.class_number,
           b.school_class_code AS next_class_code, b.class_number AS next_class_number,
           count(*) AS shared_students, count(*) / (max(a.size + b.size) - count(*)) AS overlap
    FROM rolls a
    JOIN rolls b USING (school_number, school_year, stage, sace_code, credits, student_code)
    WHERE a.semester = 1 AND b.semester = 2
    GROUP BY ALL
)
SELECT *
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY school_number, school_year, stage, sace_code, credits, school_class_code
    ORDER BY overlap DESC, next_class_number
) = 1
