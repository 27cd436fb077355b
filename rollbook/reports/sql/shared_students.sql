-- Uses: registered_enrolments
WITH taken AS (
    SELECT *,
           count(*) OVER (PARTITION BY school_year, semester, registration_number, school_number)
               AS subjects_here,
           count(*) OVER (PARTITION BY school_year, semester, registration_number, subject) AS schools_of_it
    FROM (
        SELECT DISTINCT school_year, semester, registration_number, school_number,
               stage || sace_code AS subject
        FROM registered_enrolments
    )
)
SELECT school_year, semester, registration_number, count(DISTINCT school_number) AS school_count,
       count(DISTINCT subject) AS subject_count,
       count(DISTINCT subject) FILTER (schools_of_it > 1) AS doubled_subjects,
       first(school_number ORDER BY subjects_here DESC, school_number) AS main_school_number
FROM taken
GROUP BY ALL
HAVING school_count > 1
