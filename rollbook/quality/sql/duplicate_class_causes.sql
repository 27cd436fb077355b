-- Uses: class_matches
WITH shared AS (
    SELECT DISTINCT school_number, school_year, class_code AS school_class_code, true AS is_shared
    FROM class_names
    GROUP BY school_number, school_year, semester, class_code
    HAVING count(DISTINCT class_name_id) > 1
)
SELECT school_number, school_year, school_class_code, count(*) AS class_rows,
       count(DISTINCT (semester, teacher_code)) > count(DISTINCT semester) AS co_taught,
       count(DISTINCT semester) > 1 AS handed_over, count(DISTINCT class_number) > 1 AS renumbered,
       count(is_shared) > 0 AS shared_code
FROM class_matches
LEFT JOIN shared USING (school_number, school_year, school_class_code)
WHERE NOT swd AND school_class_code IS NOT NULL
GROUP BY school_number, school_year, school_class_code
HAVING count(*) > 1
