-- Uses: certificate_enrolments
WITH listed AS (
    SELECT school_number, school_year, student_code, count(DISTINCT semester) = 2 AS in_both_semesters
    FROM students
    WHERE semester IN (1, 2)
    GROUP BY ALL
), whole_years AS (
    SELECT school_number, school_year FROM students WHERE semester = 1
    INTERSECT SELECT school_number, school_year FROM students WHERE semester = 2
)
SELECT school_number, school_year, student_code, stage, sace_code,
       if(min(semester) = 1, 'stopped', 'joined') AS break_kind, in_both_semesters
FROM certificate_enrolments
JOIN whole_years USING (school_number, school_year)
JOIN listed USING (school_number, school_year, student_code)
WHERE credits = '20' AND semester IN (1, 2)
GROUP BY ALL
HAVING count(DISTINCT semester) = 1
