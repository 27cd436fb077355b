-- Uses: certificate_enrolments
WITH placed AS (
    SELECT coalesce(district, 'unknown') AS district, school_year, stage, sace_code,
           (school_number, student_code) AS student
    FROM certificate_enrolments LEFT JOIN schools USING (school_number)
), subjects AS (
    SELECT district, school_year, stage, sace_code, count(DISTINCT student) AS student_count
    FROM placed
    GROUP BY ALL
), stages AS (
    SELECT district, school_year, stage, count(DISTINCT student) AS all_students FROM placed GROUP BY ALL
)
SELECT district, school_year, stage,
       (row_number() OVER (
           PARTITION BY district, school_year, stage ORDER BY student_count DESC, sace_code
       ))::INT AS place,
       sace_code, student_count, student_count / all_students AS student_share
FROM subjects
JOIN stages USING (district, school_year, stage)
QUALIFY place <= 5
