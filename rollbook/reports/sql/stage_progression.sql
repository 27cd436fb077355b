-- Uses: registered_enrolments
WITH taken AS (
    SELECT school_year, stage, sace_code, registration_number, list(DISTINCT school_number) AS schools
    FROM registered_enrolments
    GROUP BY ALL
)
SELECT a.school_year, a.sace_code, count(*) AS stage1_students, count(b.stage) AS continued,
       count(b.stage) FILTER (NOT list_has_any(a.schools, b.schools)) AS continued_elsewhere,
       count(b.stage) / count(*) AS continuation_rate
FROM taken a
LEFT JOIN taken b ON b.stage = 2 AND b.school_year = a.school_year + 1 AND b.sace_code = a.sace_code
                 AND b.registration_number = a.registration_number
WHERE a.stage = 1 AND a.school_year < (SELECT max(school_year) FROM students)
GROUP BY ALL
