-- Uses: certificate_enrolments
SELECT school_year,
       CASE grouping(district, school_number) WHEN 0 THEN 'school' WHEN 1 THEN 'district' ELSE 'all' END
           AS level,
       district, school_number, count(DISTINCT (school_number, student_code)) AS student_count,
       count(DISTINCT (school_number, semester, school_class_code)) AS class_count,
       count(DISTINCT (school_number, semester, student_code, school_class_code)) AS enrolment_count
FROM (
    SELECT certificate_enrolments.*, coalesce(district, 'unknown') AS district
    FROM certificate_enrolments LEFT JOIN schools USING (school_number)
)
GROUP BY school_year, ROLLUP (district, school_number)
