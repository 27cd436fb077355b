-- Uses: school_years, class_matches
SELECT school_number, school_year, count(semester) AS class_rows,
       count(semester) FILTER (length(school_class_code) > 10) AS overlong_rows,
       count(semester) FILTER (school_class_code IS NULL) AS null_code_rows,
       overlong_rows = 0 AND null_code_rows = 0 AS ready
FROM school_years
LEFT JOIN (SELECT * FROM class_matches WHERE NOT swd) USING (school_number, school_year)
GROUP BY school_number, school_year
