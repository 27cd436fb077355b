WITH listings AS (
    SELECT *, [staff_code, first_name, last_name, salutation] AS details,
           CASE WHEN last_name <> '' THEN first_name[1:7] || last_name[1] END AS code
    FROM teachers
    WHERE semester IN (1, 2)
    QUALIFY count(DISTINCT semester) OVER (PARTITION BY school_number, school_year) = 2
        AND teacher_id IS NOT NULL
        AND row_number() OVER (
            PARTITION BY school_number, school_year, semester, teacher_id ORDER BY teacher_pos
        ) = 1
)
SELECT school_number, school_year, teacher_id,
       CASE WHEN a.semester IS NULL THEN 'joined' WHEN b.semester IS NULL THEN 'left' ELSE 'changed' END
           AS difference,
       a.code AS code_before, b.code AS code_after
FROM (SELECT * FROM listings WHERE semester = 1) a
FULL JOIN (SELECT * FROM listings WHERE semester = 2) b USING (school_number, school_year, teacher_id)
WHERE a.details IS DISTINCT FROM b.details
